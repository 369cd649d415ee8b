"""The monitoring jobs and the named alert queries.

A run reads the stored queue, records its history events, and replaces the queue
at the end.  The queue it began from is kept until the next run, so a run that is
repeated after a stop begins from it again and leaves what one run would have.

``now`` is an argument everywhere; the named queries use the fixed reporting
instant of the shipped queue snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.operators import alerts, ingest, reporting
from ferrule.plans import encounters, quality as quality_plan, storage
from ferrule.session import run_folder
from ferrule.sources.tables import read_table

REPORT_NOW = "2026-01-04 00:00:00"


def _now():
    return alerts.ts(REPORT_NOW)


def queue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_queue")


def policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_policies")


def file_dates(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "encounter_feed", "source_file_name").distinct()
    return names.select(ingest.file_date_of(F.col("source_file_name")).alias("file_date"))


def candidates_from(attempts: DataFrame, results: DataFrame, dates: DataFrame, kpis: DataFrame) -> DataFrame:
    """Every alert candidate: failed loads, quality results, missing runs and stale snapshots."""
    return (
        alerts.load_failure_alerts(attempts)
        .unionByName(alerts.quality_alerts(results))
        .unionByName(alerts.missing_run_alerts(dates, attempts))
        .unionByName(alerts.stale_snapshot_alerts(dates, kpis))
    )


def candidates(spark: SparkSession, root: str) -> DataFrame:
    """The alert candidates of a folder of tables; its curated table is built once and stored."""
    tables = quality_plan.run_quality_job(spark, root, run_folder(spark, "quality"))
    return candidates_from(
        read_table(spark, root, "load_attempts"), tables["dq_result"], file_dates(spark, root),
        reporting.daily_kpis(tables["curated"]),
    )


def load_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.load_failure_alerts(read_table(spark, root, "load_attempts"))


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.quality_alerts(quality_plan.quality_rule_results(spark, root))


def missing_run_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.missing_run_alerts(file_dates(spark, root), read_table(spark, root, "load_attempts"))


def stale_snapshot_alerts(spark: SparkSession, root: str) -> DataFrame:
    kpis = reporting.daily_kpis(encounters.curated(spark, root))
    return alerts.stale_snapshot_alerts(file_dates(spark, root), kpis)


def _opening_queue(spark: SparkSession, store: str, initial: DataFrame, run: str) -> DataFrame:
    """The stored queue, or ``initial`` if there is none, as it was when the run first began."""
    if storage.complete(spark, store, "_opening_queue"):
        kept = storage.read(spark, store, "_opening_queue")
        if not kept.filter(F.col("run") == run).isEmpty():
            return kept.filter(F.col("alert_id").isNotNull()).drop("run")
    q = storage.read(spark, store, "alert_queue")
    q = (initial if q is None else q).select(*alerts.QUEUE_COLUMNS)
    marker = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in q.dtypes])
    storage.overwrite(q.unionByName(marker).withColumn("run", F.lit(run)), store, "_opening_queue")
    return storage.read(spark, store, "_opening_queue").filter(F.col("alert_id").isNotNull()).drop("run")


def _kept(df: DataFrame, store: str, name: str) -> DataFrame:
    storage.overwrite(df, store, name)
    return storage.read(df.sparkSession, store, name)


def _admit(q: DataFrame, cands: DataFrame, pol: DataFrame, now, store: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The queue with the candidates it admits, those, and their history events."""
    admitted = _kept(alerts.enqueue(q, cands, pol, now), store, name)
    return q.unionByName(admitted.select(*alerts.QUEUE_COLUMNS)), admitted, alerts.created_events(admitted)


def _retry(q: DataFrame, pol: DataFrame, now, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The queue with failed alerts returned to NEW, the changes, and their history events."""
    retried = _kept(alerts.retries(q, pol), store, "_retried")
    return alerts.apply_changes(q, retried, now), retried, alerts.status_events(retried, "RETRIED", now)


def _escalate(q: DataFrame, pol: DataFrame, now, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The queue with overdue alerts escalated and one ageing alert for them, the changes, and all history events."""
    escalated = _kept(alerts.escalations(q, pol, now), store, "_escalated")
    q, _, raised = _admit(alerts.apply_changes(q, escalated, now), alerts.ageing_candidate(escalated, now), pol, now, store, "_ageing")
    return q, escalated, alerts.status_events(escalated, "ESCALATED", now, with_old=False).unionByName(raised)


def _commit(q: DataFrame, events: DataFrame, store: str, run: str) -> None:
    storage.record(events, store, "alert_history", run)
    storage.replace(q, store, "alert_queue")


def run_enqueue(spark: SparkSession, store: str, initial_queue: DataFrame, cands: DataFrame, pol: DataFrame, now,
                run: str | None = None) -> DataFrame:
    """Admit candidates into the stored queue and log a CREATED event for each; returns the admitted rows."""
    run = run or uuid.uuid4().hex
    q, admitted, events = _admit(_opening_queue(spark, store, initial_queue, run), cands, pol, now, store, "_admitted")
    _commit(q, events, store, run)
    return admitted


def alert_enqueue(spark: SparkSession, root: str) -> DataFrame:
    store = run_folder(spark, "alert-enqueue")
    admitted = run_enqueue(spark, store, queue(spark, root), candidates(spark, root), policies(spark, root), _now())
    return admitted.select(
        "alert_id", "alert_code", "alert_source", "alert_category", "source_record_key", "dedupe_key", "run_date",
        "severity", "priority_score", "alert_status", "escalation_level", "retry_count", "created_datetime",
        "sla_due_datetime",
    )


def run_retry(spark: SparkSession, store: str, initial_queue: DataFrame, pol: DataFrame, now, run: str | None = None) -> DataFrame:
    """Return failed alerts to NEW in the stored queue and log a RETRIED event for each; returns the changes."""
    run = run or uuid.uuid4().hex
    q, retried, events = _retry(_opening_queue(spark, store, initial_queue, run), pol, now, store)
    _commit(q, events, store, run)
    return retried


def run_escalation(spark: SparkSession, store: str, initial_queue: DataFrame, pol: DataFrame, now,
                   run: str | None = None) -> DataFrame:
    """Escalate overdue alerts in the stored queue, log them and raise one ageing alert; returns the changes."""
    run = run or uuid.uuid4().hex
    q, escalated, events = _escalate(_opening_queue(spark, store, initial_queue, run), pol, now, store)
    _commit(q, events, store, run)
    return escalated


def run_monitoring(spark: SparkSession, store: str, initial_queue: DataFrame, cands: DataFrame, pol: DataFrame, now,
                   run: str | None = None) -> DataFrame:
    """Enqueue, retry, escalate and summarise, storing queue, history and summary; returns the stored queue.

    The alerts that candidates led to are stored as ``alerts_admitted``.
    """
    run = run or uuid.uuid4().hex
    q, admitted, created = _admit(_opening_queue(spark, store, initial_queue, run), cands, pol, now, store, "_admitted")
    storage.record(admitted, store, "alerts_admitted", run)
    q, _, retried = _retry(q, pol, now, store)
    q, _, escalated = _escalate(q, pol, now, store)
    _commit(q, created.unionByName(retried).unionByName(escalated), store, run)
    final = storage.read(spark, store, "alert_queue")
    storage.replace(alerts.operational_summary(final, now), store, "alert_operational_summary")
    return final


def run_settlement(spark: SparkSession, store: str, initial_queue: DataFrame, settled: Callable[[DataFrame], DataFrame],
                   cands: DataFrame, pol: DataFrame, now, run: str | None = None) -> DataFrame:
    """Close the alerts that ``settled`` finds in the stored queue, then admit candidates; returns the closed ones.

    The closed alerts are stored as ``alerts_closed``, with one history event each.
    """
    run = run or uuid.uuid4().hex
    q = _opening_queue(spark, store, initial_queue, run)
    closed = storage.record(settled(q), store, "alerts_closed", run)
    q, _, created = _admit(alerts.apply_changes(q, closed, now), cands, pol, now, store, "_admitted")
    _commit(q, alerts.status_events(closed, "CLOSED", now).unionByName(created), store, run)
    return closed


def daily_monitoring(spark: SparkSession, root: str) -> DataFrame:
    store = run_folder(spark, "monitoring")
    final = run_monitoring(spark, store, queue(spark, root), candidates(spark, root), policies(spark, root), _now())
    return final.groupBy("alert_code", "alert_status").agg(F.count(F.lit(1)).alias("alerts"))


def replay_queue(cands: DataFrame, pol: DataFrame, first_day, last_day, run_hour: int = 2) -> DataFrame:
    """The queue left by daily monitoring runs on every day from ``first_day`` to ``last_day``, from empty.

    Day d offers the candidates dated before d not offered earlier, at
    d + ``run_hour`` hours.  Without delivery actions nothing fails or
    closes, so every queued alert stays open: a candidate is suppressed only
    by an earlier admission of its key inside the policy window, which is a
    small fold over the offer days of that key.  An admitted alert escalates
    on the first run at least its policy's escalation minutes after creation,
    and every run that escalates an alert other than an ageing alert raises
    one ageing alert.
    """
    day_minutes = 1440
    active = F.broadcast(pol.filter(F.col("is_active")).select(
        "alert_code", "alert_source", "default_severity", "default_priority", "suppress_duplicates",
        "dedupe_window_minutes"))
    esc_pol = F.broadcast(pol.filter(F.col("escalation_minutes").isNotNull()).select("alert_code", "escalation_minutes"))
    c = cands.withColumn("offer_day", F.greatest(F.date_add("run_date", 1), first_day))
    c = c.filter(F.col("offer_day") <= last_day).join(active, ["alert_code", "alert_source"])
    c = c.withColumn("_k", F.coalesce("dedupe_key", F.lit("")))
    first = F.row_number().over(Window.partitionBy("alert_code", "_k", "offer_day").orderBy(*alerts.candidate_order()))
    c = c.withColumn("_rn", first)
    suppress = F.coalesce(F.col("suppress_duplicates"), F.lit(False))
    plain = c.filter(~suppress)
    keyed = c.filter(suppress & (F.col("_rn") == 1))
    days = keyed.groupBy("alert_code", "_k", "dedupe_window_minutes").agg(
        F.array_sort(F.collect_set(F.unix_date("offer_day"))).alias("_days")
    )
    init = F.struct(F.lit(None).cast("int").alias("last"), F.array().cast("array<int>").alias("kept"))

    def step(acc, d):
        free = acc["last"].isNull() | ((d - acc["last"]) * day_minutes > F.col("dedupe_window_minutes"))
        return F.when(free, F.struct(d.alias("last"), F.array_append(acc["kept"], d).alias("kept"))).otherwise(acc)

    kept = days.select("alert_code", "_k", F.explode(F.aggregate("_days", init, step)["kept"]).alias("_day"))
    keyed = keyed.join(kept, ["alert_code", "_k"]).filter(F.unix_date("offer_day") == F.col("_day")).drop("_day")
    admitted = plain.unionByName(keyed).select("alert_code", "offer_day")
    admitted = admitted.join(esc_pol, "alert_code", "left").withColumn(
        "esc_day", F.date_add("offer_day", F.ceil(F.col("escalation_minutes") / day_minutes).cast("int"))
    )
    ageing_days = admitted.filter(
        (F.col("alert_code") != alerts.AGEING_CODE) & (F.col("esc_day") <= last_day)
    ).select(F.col("esc_day").alias("offer_day")).distinct()
    # An ageing alert is keyed by the minute of its run, so no earlier one suppresses it.
    ageing_ok = active.filter((F.col("alert_code") == alerts.AGEING_CODE) & (F.col("alert_source") == "PLATFORM"))
    ageing = ageing_days.withColumn("alert_code", F.lit(alerts.AGEING_CODE)).join(ageing_ok, "alert_code")
    ageing = ageing.select("alert_code", "offer_day").join(esc_pol, "alert_code", "left").withColumn(
        "esc_day",
        F.date_add("offer_day", F.greatest(F.lit(1), F.ceil(F.col("escalation_minutes") / day_minutes)).cast("int")),
    )
    allq = admitted.unionByName(ageing)
    status = F.when(F.col("esc_day") <= last_day, "ESCALATED").otherwise("NEW")
    return allq.select("alert_code", status.alias("alert_status"), F.col("offer_day").alias("created_day"))


def monitoring_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the queue from empty by one monitoring run per day over the feed's date span."""
    bounds = file_dates(spark, root).agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
    first_day = F.date_add(F.lit(bounds["lo"]), 1)
    last_day = F.date_add(F.lit(bounds["hi"]), 1)
    # The replay reads the candidates in several branches; store them once.
    store = run_folder(spark, "monitoring-replay")
    storage.overwrite(candidates(spark, root), store, "_candidates")
    q = replay_queue(storage.read(spark, store, "_candidates"), policies(spark, root), first_day, last_day)
    return q.groupBy("alert_code", "alert_status").agg(F.count(F.lit(1)).alias("alerts"))


def alert_action_apply(spark: SparkSession, root: str) -> DataFrame:
    return alerts.apply_actions(queue(spark, root), read_table(spark, root, "alert_actions"))


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    return alerts.action_history(queue(spark, root), read_table(spark, root, "alert_actions"))


def alert_escalation(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that an escalation run changes in a stored copy of the queue."""
    return run_escalation(spark, run_folder(spark, "alert-escalation"), queue(spark, root), policies(spark, root), _now())


def alert_retry(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that a retry run changes in a stored copy of the queue."""
    return run_retry(spark, run_folder(spark, "alert-retry"), queue(spark, root), policies(spark, root), _now())


def alert_operational_summary(spark: SparkSession, root: str) -> DataFrame:
    return alerts.operational_summary(queue(spark, root), _now())


def open_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.open_alerts(queue(spark, root), policies(spark, root), _now())


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return alerts.sla_breaches(queue(spark, root), _now())


def alert_backlog(spark: SparkSession, root: str) -> DataFrame:
    return alerts.backlog(queue(spark, root), _now())
