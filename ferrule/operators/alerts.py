"""Alert tables: candidate generation, admission to the queue, guarded status changes.

All steps are set operations with ``now`` as an argument.  Open statuses are
NEW, ACKNOWLEDGED, SENT, FAILED and ESCALATED.  Policies are a fixed
configuration table of a few rows and are broadcast.

Action replay is order dependent, but each guarded transition either moves an
alert to a fixed status (MARK_FAILED, ACKNOWLEDGE, CLOSE) or to SENT unless the
alert is FAILED (MARK_SENT).  So the status before any action follows from the
last earlier "resetting" action and whether a MARK_SENT came after it; that is
computed with running window frames per alert, without collecting an alert's
actions into one array.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.calendar import date_text, hours_crossed
from ferrule.functions.numeric import half_up

OPEN = ["NEW", "ACKNOWLEDGED", "SENT", "FAILED", "ESCALATED"]
STATUSES = ["NEW", "ACKNOWLEDGED", "SENT", "FAILED", "ESCALATED", "CLOSED"]
#: What each action does: the statuses that it changes, and the one that it sets.
TRANSITIONS = {
    "MARK_SENT": (["NEW", "ACKNOWLEDGED", "ESCALATED"], "SENT"),
    "MARK_FAILED": (["NEW", "ACKNOWLEDGED", "SENT", "ESCALATED"], "FAILED"),
    "ACKNOWLEDGE": (["NEW", "SENT", "FAILED", "ESCALATED"], "ACKNOWLEDGED"),
    "CLOSE": (OPEN, "CLOSED"),
}
AGEING_CODE = "OPEN_CRITICAL_AGEING"

CANDIDATE_COLUMNS = [
    "alert_code",
    "alert_source",
    "alert_category",
    "source_record_key",
    "correlation_key",
    "dedupe_key",
    "run_date",
    "alert_subject",
    "alert_message",
    "severity",
    "priority_score",
]

QUEUE_COLUMNS = [
    "alert_id", "alert_code", "alert_source", "alert_category", "source_record_key", "correlation_key",
    "dedupe_key", "run_date", "alert_subject", "alert_message", "severity", "priority_score", "alert_status",
    "escalation_level", "retry_count", "owner_name", "acknowledged_by", "acknowledged_datetime", "sent_to",
    "sent_datetime", "failure_reason", "last_retry_datetime", "sla_due_datetime", "created_datetime",
    "updated_datetime",
]

HISTORY_COLUMNS = ["alert_id", "event_type", "event_message", "old_status", "new_status", "event_by", "event_datetime"]

CRLF = "\r\n"


def ts(value: str | _dt.datetime) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value))


def _text(c: Column) -> Column:
    """Text with a placeholder for null values."""
    return F.coalesce(c.cast("string"), F.lit("(none)"))


def _candidate(df: DataFrame, **cols: Column) -> DataFrame:
    types = {"run_date": "date", "priority_score": "int"}
    return df.select(*[cols[c].cast(types.get(c, "string")).alias(c) for c in CANDIDATE_COLUMNS])


def load_failure_alerts(attempts: DataFrame) -> DataFrame:
    """One critical ETL_FAILURE candidate per failed load attempt."""
    f = attempts.filter(F.col("load_status") == "FAILED")
    key = F.col("attempt_id").cast("string")
    return _candidate(
        f,
        alert_code=F.lit("ETL_FAILURE"),
        alert_source=F.lit("ETL"),
        alert_category=F.lit("FAILURE"),
        source_record_key=key,
        correlation_key=F.concat(F.lit("ETL|"), _text(F.col("process_name"))),
        dedupe_key=F.concat(F.lit("ETL_FAILURE|"), key),
        run_date=F.to_date("start_datetime"),
        alert_subject=F.concat(F.lit("ETL failure: "), _text(F.col("source_file_name"))),
        alert_message=F.concat_ws(
            CRLF,
            F.concat(F.lit("Process: "), _text(F.col("process_name"))),
            F.concat(F.lit("File: "), _text(F.col("source_file_name"))),
            F.concat(F.lit("Started: "), _text(F.col("start_datetime"))),
            F.concat(F.lit("Error: "), _text(F.col("error_message"))),
        ),
        severity=F.lit("CRITICAL"),
        priority_score=F.lit(100),
    )


def result_key() -> Column:
    """The key of a quality rule result in alerts: rule, date and, if the result has one, dimension."""
    return F.concat_ws("|", "rule_code", date_text(F.col("metric_date")), "dimension_1")


def quality_alerts(results: DataFrame) -> DataFrame:
    """Rule results that warned or failed, as DQ alert candidates."""
    r = results.filter(F.col("status").isin("WARN", "FAIL"))
    warn = F.col("status") == "WARN"
    srk = result_key()
    return _candidate(
        r,
        alert_code=F.when(warn, "DQ_WARNING").otherwise("DQ_FAILURE"),
        alert_source=F.lit("DQ"),
        alert_category=F.when(warn, "THRESHOLD").otherwise("FAILURE"),
        source_record_key=srk,
        correlation_key=F.concat(F.lit("DQ|"), F.col("rule_code")),
        dedupe_key=F.concat(F.lit("DQ|"), srk),
        run_date=F.col("metric_date"),
        alert_subject=F.concat(F.lit("Data quality "), F.col("status"), F.lit(": "), F.col("rule_code")),
        alert_message=F.concat_ws(
            CRLF,
            F.concat(F.lit("Rule: "), F.col("rule_code")),
            F.concat(F.lit("Date: "), date_text(F.col("metric_date"))),
            F.concat(F.lit("Value: "), _text(F.col("metric_value"))),
            F.concat(F.lit("Rows affected: "), _text(F.col("rows_affected"))),
        ),
        severity=F.when(warn, "MEDIUM").otherwise("HIGH"),
        priority_score=F.when(warn, 60).when(F.col("severity") == "CRITICAL", 90).otherwise(80),
    )


def date_range(df: DataFrame, start: Column, end: Column, name: str = "d") -> DataFrame:
    """One row per calendar date from start to end inclusive, given one-row bounds in ``df``."""
    return df.select(F.explode(F.sequence(start, end)).alias(name))


def _dated_alert(dates: DataFrame, code: str, source: str, category: str, severity: str, priority: int,
                 subject: str) -> DataFrame:
    key = date_text(F.col("d"))
    return _candidate(
        dates,
        alert_code=F.lit(code),
        alert_source=F.lit(source),
        alert_category=F.lit(category),
        source_record_key=key,
        correlation_key=F.lit(f"{source}|{code}"),
        dedupe_key=F.concat(F.lit(f"{code}|"), key),
        run_date=F.col("d"),
        alert_subject=F.concat(F.lit(subject + " "), key),
        alert_message=F.concat_ws(CRLF, F.concat(F.lit("Date: "), key), F.lit(subject)),
        severity=F.lit(severity),
        priority_score=F.lit(priority),
    )


def missing_run_alerts(file_dates: DataFrame, attempts: DataFrame) -> DataFrame:
    """Critical staleness alerts for expected load days on which no load attempt started.

    ``file_dates`` has a ``file_date`` column; the expected days run from the
    day after the earliest to the day after the latest file date.
    """
    bounds = file_dates.agg(F.min("file_date").alias("_lo"), F.max("file_date").alias("_hi"))
    days = date_range(bounds, F.date_add("_lo", 1), F.date_add("_hi", 1))
    ran = attempts.select(F.to_date("start_datetime").alias("d")).distinct()
    missing = days.join(ran, "d", "left_anti")
    return _dated_alert(missing, "ETL_MISSING_RUN", "ETL", "STALENESS", "CRITICAL", 95, "No load run on")


def stale_snapshot_alerts(file_dates: DataFrame, kpis: DataFrame) -> DataFrame:
    """Staleness alerts for requested dates without a daily KPI snapshot row."""
    bounds = file_dates.agg(F.min("file_date").alias("_lo"), F.max("file_date").alias("_hi"))
    days = date_range(bounds, F.col("_lo"), F.col("_hi"))
    have = kpis.select(F.col("activity_date").alias("d"))
    missing = days.join(have, "d", "left_anti")
    return _dated_alert(missing, "REPORTING_STALE", "REPORTING", "STALENESS", "HIGH", 70, "No KPI snapshot for")


def _norm_key(c: Column) -> Column:
    """Dedupe keys compare with null equal to blank."""
    return F.coalesce(c, F.lit(""))


def candidate_order() -> list[Column]:
    return [F.col("run_date"), F.col("alert_code"), F.col("source_record_key")]


def _new_alert_id(now: Column) -> Column:
    h = F.xxhash64(F.col("alert_code"), _norm_key(F.col("dedupe_key")), F.col("source_record_key"), F.col("_rn"), now)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def enqueue(queue: DataFrame, candidates: DataFrame, policies: DataFrame, now: Column) -> DataFrame:
    """Admitted candidates as new queue rows.

    Candidates need an active policy for their (code, source).  Under a
    duplicate-suppressing policy a candidate is dropped when an open, not
    failed, queued alert with the same code and dedupe key was created within
    the policy window, or an earlier candidate of the batch has that key.
    """
    pol = F.broadcast(
        policies.filter(F.col("is_active")).select(
            "alert_code", "alert_source", "default_severity", "default_priority", "suppress_duplicates",
            "dedupe_window_minutes", "sla_hours",
        )
    )
    c = candidates.join(pol, ["alert_code", "alert_source"])
    c = c.withColumn("_k", _norm_key(F.col("dedupe_key")))
    recent = (
        queue.filter(F.col("alert_status").isin("NEW", "ACKNOWLEDGED", "SENT", "ESCALATED"))
        .select("alert_code", F.col("dedupe_key"), "created_datetime")
        .join(F.broadcast(policies.select("alert_code", "dedupe_window_minutes")), "alert_code")
        .filter(F.col("created_datetime") >= now - F.make_dt_interval(mins=F.col("dedupe_window_minutes")))
        .select("alert_code", _norm_key(F.col("dedupe_key")).alias("_k"))
        .distinct()
        .withColumn("_queued", F.lit(True))
    )
    c = c.join(recent, ["alert_code", "_k"], "left")
    first = F.row_number().over(Window.partitionBy("alert_code", "_k").orderBy(*candidate_order()))
    c = c.withColumn("_rn", first)
    suppress = F.coalesce(F.col("suppress_duplicates"), F.lit(False))
    keep = ~suppress | (F.col("_queued").isNull() & (F.col("_rn") == 1))
    a = c.filter(keep)
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_s = F.lit(None).cast("string")
    return a.select(
        _new_alert_id(now).alias("alert_id"),
        "alert_code", "alert_source", "alert_category", "source_record_key", "correlation_key", "dedupe_key",
        "run_date", "alert_subject", "alert_message",
        F.coalesce("severity", "default_severity").alias("severity"),
        F.coalesce("priority_score", "default_priority").cast("int").alias("priority_score"),
        F.lit("NEW").alias("alert_status"),
        F.lit(0).alias("escalation_level"),
        F.lit(0).alias("retry_count"),
        null_s.alias("owner_name"), null_s.alias("acknowledged_by"), null_ts.alias("acknowledged_datetime"),
        null_s.alias("sent_to"), null_ts.alias("sent_datetime"), null_s.alias("failure_reason"),
        null_ts.alias("last_retry_datetime"),
        (now + F.make_dt_interval(hours=F.col("sla_hours"))).alias("sla_due_datetime"),
        now.alias("created_datetime"),
        now.alias("updated_datetime"),
    )


def created_events(admitted: DataFrame) -> DataFrame:
    """A CREATED history event per admitted alert."""
    return admitted.select(
        "alert_id",
        F.lit("CREATED").alias("event_type"),
        F.concat(F.lit("Alert created: "), F.col("alert_subject")).alias("event_message"),
        F.lit(None).cast("string").alias("old_status"),
        F.lit("NEW").alias("new_status"),
        F.lit("system").alias("event_by"),
        F.col("created_datetime").alias("event_datetime"),
    )


def _transition(before: Column, action: Column) -> Column:
    """Status after applying one action; an illegal action leaves the status as it is."""
    after = F
    for name, (allowed, status) in TRANSITIONS.items():
        after = after.when((action == name) & before.isin(allowed), F.lit(status))
    return after.otherwise(before)


def action_steps(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """Each action of a known alert with the status before and after it, in replay order."""
    a = actions.select(
        "action_id", "alert_id", F.upper(F.trim("action_type")).alias("action"), "action_datetime", "actor",
        "recipient", "failure_reason", "owner_name",
    )
    q = queue.select("alert_id", F.col("alert_status").alias("_s0"))
    a = a.join(q, "alert_id")
    w = Window.partitionBy("alert_id").orderBy("action_datetime", "action_id")
    a = a.withColumn("_pos", F.row_number().over(w))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    a = a.select(
        "*",
        F.max(F.when(F.col("action").isin("MARK_FAILED", "ACKNOWLEDGE"), F.struct("_pos", "action"))).over(prior).alias("_reset"),
        F.max(F.when(F.col("action") == "MARK_SENT", F.col("_pos"))).over(prior).alias("_sent_pos"),
        F.max(F.when(F.col("action") == "CLOSE", F.lit(1))).over(prior).alias("_closed"),
    )
    reset_state = F.when(F.col("_reset.action") == "MARK_FAILED", "FAILED").when(
        F.col("_reset.action") == "ACKNOWLEDGE", "ACKNOWLEDGED"
    )
    base = F.when(F.col("_reset").isNotNull(), reset_state).otherwise(F.col("_s0"))
    sent_after = F.col("_sent_pos").isNotNull() & (F.col("_reset").isNull() | (F.col("_sent_pos") > F.col("_reset._pos")))
    after_sent = F.when(base.isin("NEW", "ACKNOWLEDGED", "ESCALATED", "SENT"), F.lit("SENT")).otherwise(base)
    before = (
        F.when((F.col("_s0") == "CLOSED") | F.col("_closed").isNotNull(), F.lit("CLOSED"))
        .when(sent_after, after_sent)
        .otherwise(base)
    )
    a = a.withColumn("old_status", before)
    a = a.withColumn("new_status", _transition(F.col("old_status"), F.col("action")))
    return a.withColumn("effective", F.col("old_status") != F.col("new_status"))


def apply_actions(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """Each alert's final state after its actions; illegal actions change nothing."""
    s = action_steps(queue, actions).filter("effective")
    by = F.col("_pos")

    def is_(status: str) -> Column:
        return F.col("new_status") == status

    agg = s.groupBy("alert_id").agg(
        F.max_by("new_status", by).alias("_status"),
        F.max_by(F.when(is_("SENT"), F.struct("action_datetime", "recipient")), F.when(is_("SENT"), by)).alias("_sent"),
        F.max_by(F.when(is_("FAILED"), F.struct("action_datetime", "failure_reason")), F.when(is_("FAILED"), by)).alias("_failed"),
        F.count_if(is_("FAILED")).alias("_fails"),
        F.max_by(F.when(is_("ACKNOWLEDGED"), F.struct("action_datetime", "actor")), F.when(is_("ACKNOWLEDGED"), by)).alias("_ack"),
        F.max_by(F.col("owner_name"), F.when(is_("ACKNOWLEDGED") & F.col("owner_name").isNotNull(), by)).alias("_owner"),
        F.max_by("action_datetime", by).alias("_updated"),
    )
    q = queue.join(agg, "alert_id", "left")
    return q.select(
        "alert_id",
        F.coalesce("_status", "alert_status").alias("alert_status"),
        F.when(F.col("_sent").isNotNull(), F.col("_sent.recipient")).otherwise(F.col("sent_to")).alias("sent_to"),
        F.coalesce("_sent.action_datetime", "sent_datetime").alias("sent_datetime"),
        F.when(F.col("_failed").isNotNull(), F.col("_failed.failure_reason")).otherwise(F.col("failure_reason")).alias("failure_reason"),
        (F.col("retry_count") + F.coalesce("_fails", F.lit(0))).cast("int").alias("retry_count"),
        F.coalesce("_failed.action_datetime", "last_retry_datetime").alias("last_retry_datetime"),
        F.when(F.col("_ack").isNotNull(), F.col("_ack.actor")).otherwise(F.col("acknowledged_by")).alias("acknowledged_by"),
        F.coalesce("_ack.action_datetime", "acknowledged_datetime").alias("acknowledged_datetime"),
        F.coalesce("_owner", "owner_name").alias("owner_name"),
        F.coalesce("_updated", "updated_datetime").alias("updated_datetime"),
    )


def action_history(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """One event per effective status change, joined to its alert's code, severity and correlation key."""
    s = action_steps(queue, actions).filter("effective")
    details = queue.select("alert_id", "alert_code", "severity", "correlation_key")
    return s.join(details, "alert_id").select(
        "action_id",
        "alert_id",
        F.col("new_status").alias("event_type"),
        "old_status",
        "new_status",
        F.col("action_datetime").alias("event_datetime"),
        F.col("actor").alias("event_by"),
        "alert_code",
        "severity",
        "correlation_key",
    )


def escalations(queue: DataFrame, policies: DataFrame, now: Column) -> DataFrame:
    """Open, unescalated alerts older than their policy's escalation time."""
    pol = F.broadcast(policies.filter(F.col("escalation_minutes").isNotNull()).select("alert_code", "escalation_minutes"))
    q = queue.filter(F.col("alert_status").isin(*OPEN) & (F.col("escalation_level") == 0)).join(pol, "alert_code")
    q = q.filter(F.col("created_datetime") <= now - F.make_dt_interval(mins=F.col("escalation_minutes")))
    return q.select(
        "alert_id", "alert_code", F.col("alert_status").alias("old_status"), F.lit("ESCALATED").alias("alert_status"),
        F.lit(1).alias("escalation_level"), now.alias("updated_datetime"),
    )


def ageing_candidate(escalated: DataFrame, now: Column) -> DataFrame:
    """One OPEN_CRITICAL_AGEING candidate keyed by ``now`` to the minute, if any other alert escalated."""
    n = escalated.filter(F.col("alert_code") != AGEING_CODE).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 0")
    key = F.date_format(now, "yyyy-MM-dd HH:mm")
    return _candidate(
        n,
        alert_code=F.lit(AGEING_CODE),
        alert_source=F.lit("PLATFORM"),
        alert_category=F.lit("SLA"),
        source_record_key=key,
        correlation_key=F.lit("PLATFORM|" + AGEING_CODE),
        dedupe_key=F.concat(F.lit(AGEING_CODE + "|"), key),
        run_date=F.to_date(now),
        alert_subject=F.concat(F.lit("Open alerts escalated at "), key),
        alert_message=F.concat(F.col("_n").cast("string"), F.lit(" open alerts passed their escalation time")),
        severity=F.lit("CRITICAL"),
        priority_score=F.lit(98),
    )


def retries(queue: DataFrame, policies: DataFrame) -> DataFrame:
    """Failed alerts below their policy's retry maximum, returned to NEW."""
    pol = F.broadcast(policies.select("alert_code", "max_retry_count"))
    q = queue.filter(F.col("alert_status") == "FAILED").join(pol, "alert_code")
    q = q.filter(F.col("retry_count") < F.col("max_retry_count"))
    return q.select(
        "alert_id", "alert_code", "retry_count", F.lit("FAILED").alias("old_status"), F.lit("NEW").alias("alert_status")
    )


def status_events(changes: DataFrame, event_type: str, now: Column, with_old: bool = True) -> DataFrame:
    return changes.select(
        "alert_id",
        F.lit(event_type).alias("event_type"),
        F.concat(F.lit(event_type.capitalize() + ": "), F.col("alert_code")).alias("event_message"),
        (F.col("old_status") if with_old else F.lit(None).cast("string")).alias("old_status"),
        F.col("alert_status").alias("new_status"),
        F.lit("system").alias("event_by"),
        now.alias("event_datetime"),
    )


def apply_changes(queue: DataFrame, changes: DataFrame, now: Column) -> DataFrame:
    """Overlay status, escalation level and update time from ``changes`` onto the queue."""
    cols = [c for c in ("alert_status", "escalation_level") if c in changes.columns]
    ch = changes.select("alert_id", *[F.col(c).alias("_" + c) for c in cols], F.lit(True).alias("_hit"))
    ch = ch.dropDuplicates(["alert_id"])
    q = queue.join(ch, "alert_id", "left")
    out = []
    for c in QUEUE_COLUMNS:
        if c in cols:
            out.append(F.coalesce(F.col("_" + c), F.col(c)).alias(c))
        elif c == "updated_datetime":
            out.append(F.when(F.col("_hit"), now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return q.select(*out)


def _age_hours(start: Column, now: Column) -> Column:
    return hours_crossed(start, now)


def operational_summary(queue: DataFrame, now: Column) -> DataFrame:
    """Per creation date, source, category and severity: status counts, open count, mean open age, past SLA."""
    is_open = F.col("alert_status").isin(*OPEN)
    aggs = [F.count_if(F.col("alert_status") == s).alias(f"{s.lower()}_count") for s in STATUSES]
    g = queue.groupBy(F.to_date("created_datetime").alias("created_date"), "alert_source", "alert_category", "severity").agg(
        *aggs,
        F.count_if(is_open).alias("open_count"),
        F.avg(F.when(is_open, _age_hours(F.col("created_datetime"), now))).alias("_age"),
        F.count_if(is_open & (F.col("sla_due_datetime") < now)).alias("open_past_sla"),
    )
    return g.select(
        "created_date", "alert_source", "alert_category", "severity", *[f"{s.lower()}_count" for s in STATUSES],
        "open_count", half_up(F.col("_age"), 2).alias("avg_open_age_hours"), "open_past_sla",
    )


def open_alerts(queue: DataFrame, policies: DataFrame, now: Column) -> DataFrame:
    """Open alerts with age in hours and their policy's routing fields."""
    pol = F.broadcast(policies.select("alert_code", "escalation_minutes", "max_retry_count", "sla_hours"))
    q = queue.filter(F.col("alert_status").isin(*OPEN)).join(pol, "alert_code", "left")
    return q.select(
        "alert_id", "alert_code", "severity", "priority_score", "alert_status", "owner_name", "created_datetime",
        "sla_due_datetime", half_up(_age_hours(F.col("created_datetime"), now), 2).alias("age_hours"),
        "escalation_minutes", "max_retry_count", "sla_hours",
    )


def sla_breaches(queue: DataFrame, now: Column) -> DataFrame:
    """Open alerts due strictly before ``now`` with hours overdue."""
    q = queue.filter(F.col("alert_status").isin(*OPEN) & (F.col("sla_due_datetime") < now))
    return q.select(
        "alert_id", "alert_code", "severity", "alert_status", "owner_name", "sla_due_datetime",
        half_up(_age_hours(F.col("sla_due_datetime"), now), 2).alias("hours_overdue"),
    )


def backlog(queue: DataFrame, now: Column) -> DataFrame:
    """Open count and mean age per source, category and severity."""
    q = queue.filter(F.col("alert_status").isin(*OPEN))
    return q.groupBy("alert_source", "alert_category", "severity").agg(
        F.count(F.lit(1)).alias("open_count"),
        half_up(F.avg(_age_hours(F.col("created_datetime"), now)), 2).alias("avg_age_hours"),
    )
