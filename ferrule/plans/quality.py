"""The daily quality job and the named quality queries.

The job profiles the encounter dates it is given and adds them to three small
histories with a few rows for each date: metrics, costs (count, sum and sum of
squares) and encounters by type.  Rules that compare a date with those before it
read these histories, so a new date is checked without reading the encounters of
others.  Results, offending rows and run records are stored by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import ingest, quality, reporting
from ferrule.operators.common import tasks_for
from ferrule.plans import encounters, storage
from ferrule.session import run_folder, stored

#: Histories with rows for each date, their date column and what they are made of.
HISTORIES = {
    "daily_metric_history": ("metric_date", quality.daily_metrics),
    "daily_cost_history": ("encounter_date", quality.daily_costs),
    "daily_type_history": ("encounter_date", quality.daily_types),
}


def _inputs(spark: SparkSession, root: str):
    raw = encounters.feed(spark, root)
    types = encounters.encounter_types(spark, root)
    valid = ingest.conform(raw, types)
    enc = ingest.fold_files(valid)
    return valid, enc, types


def _catalogue(spark: SparkSession, include_minimum_volume: bool) -> DataFrame:
    cat = quality.rule_catalogue(spark)
    return cat.withColumn("is_active", F.lit(True)) if include_minimum_volume else cat


def _extend_history(enc: DataFrame, store: str, name: str) -> DataFrame:
    """Bring the dates of ``enc`` up to date in a history; returns the whole history."""
    date, profile = HISTORIES[name]
    fresh, history = profile(enc), storage.read(enc.sparkSession, store, name)
    storage.replace(fresh if history is None else quality.merge_daily(history, fresh, date), store, name)
    return storage.read(enc.sparkSession, store, name)


def run_checks(valid: DataFrame, enc: DataFrame, types: DataFrame, prac: DataFrame, store: str, run: str = "all",
               include_minimum_volume: bool = False, repeated: DataFrame | None = None) -> dict[str, DataFrame]:
    """Run all active rules for the dates of ``enc`` and store histories, results, issues and run records.

    ``valid`` holds the valid lines and ``enc`` the curated encounters of the dates
    to check; both are read several times, so they should be stored.  If the keys
    that several lines carry are known (``repeated``, see ``quality.repeated_keys``),
    the lines are not read.  A run that is repeated under its name replaces what it
    stored before.  Returns what this run stored.
    """
    spark = enc.sparkSession
    metrics, costs, kinds = (_extend_history(enc, store, name) for name in HISTORIES)
    storage.overwrite(enc.select("encounter_date").distinct(), store, "_dates")
    dates = F.broadcast(storage.read(spark, store, "_dates"))  # one row for each date

    def checked(rows: DataFrame, date: str = "metric_date") -> DataFrame:
        return rows.join(dates, rows[date] == dates["encounter_date"], "left_semi")

    storage.overwrite(quality.duplicate_key_groups(valid) if repeated is None else repeated, store, "_duplicate_keys")
    dups = storage.read(spark, store, "_duplicate_keys")
    limits = checked(quality.cost_thresholds(costs), "encounter_date")
    checks = [
        checked(quality.volume_anomaly(metrics)),
        quality.completeness(checked(metrics)),
        quality.duplicate_keys(valid if repeated is None else dates, dups),
        quality.orphans(enc, prac, types),
        checked(quality.distribution_drift(kinds)),
        quality.cost_outliers(enc, limits),
    ]
    if include_minimum_volume:
        checks.append(quality.minimum_volume(enc, prac))
    found = storage.record(quality.rule_results(checks, _catalogue(spark, include_minimum_volume)), store, "dq_result", run)
    return {
        "daily_metric_history": metrics,
        "dq_result": found,
        "dq_issue_detail": storage.record(quality.issue_details(dups, enc, prac, types, limits), store, "dq_issue_detail", run),
        "dq_run": storage.record(quality.run_summary(found, checked(metrics)), store, "dq_run", run),
    }


def run_quality_job(spark: SparkSession, root: str, store: str, include_minimum_volume: bool = False) -> dict:
    """``run_checks`` for every date of a folder of tables; the curated table comes with the results."""
    types = encounters.encounter_types(spark, root)
    lines = encounters.feed(spark, root)
    valid = ingest.conform(lines, types)
    storage.overwrite(ingest.fold_files(valid, count_lines=True, tasks=tasks_for(lines)), store, "_curated")
    counted = storage.read(spark, store, "_curated")
    enc = counted.drop("lines")
    tables = run_checks(valid, enc, types, encounters.practices(spark, root), store,
                        include_minimum_volume=include_minimum_volume, repeated=quality.repeated_keys(counted))
    return tables | {"curated": enc}


def _job(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return run_quality_job(spark, root, run_folder(spark, "quality"))


def _ordered_metrics(df: DataFrame) -> DataFrame:
    cols = ["metric_date", "max_source_file_name", "total_records", "distinct_patients", "distinct_practices",
            "distinct_clinicians", "avg_cost", "min_cost", "max_cost", "total_cost", "null_diagnosis_count",
            "null_diagnosis_rate"]
    return df.select(*cols)


def daily_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Profile each encounter date, upserted into a metric history stored under the shared folder."""
    _, enc, _ = _inputs(spark, root)
    return _ordered_metrics(_extend_history(stored(enc, "curated"), run_folder(spark, "quality-metrics"), "daily_metric_history"))


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    _, enc, _ = _inputs(spark, root)
    return quality.daily_metrics(stored(enc, "curated"))


def volume_anomaly_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.volume_anomaly(_metrics(spark, root))


def diagnosis_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.completeness(_metrics(spark, root))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    valid, _, _ = _inputs(spark, root)
    return quality.duplicate_keys(valid)


def reference_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    _, enc, types = _inputs(spark, root)
    return quality.orphans(enc, encounters.practices(spark, root), types)


def type_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    _, enc, _ = _inputs(spark, root)
    return quality.distribution_drift(quality.daily_types(enc))


def cost_outlier_check(spark: SparkSession, root: str) -> DataFrame:
    _, enc, _ = _inputs(spark, root)
    enc = stored(enc, "curated")
    return quality.cost_outliers(enc, quality.cost_thresholds(quality.daily_costs(enc)))


def practice_minimum_volume(spark: SparkSession, root: str) -> DataFrame:
    _, enc, _ = _inputs(spark, root)
    out = quality.minimum_volume(enc, encounters.practices(spark, root))
    return out.select("rule_code", "metric_date", "dimension_1", "metric_value", "threshold_min", "status",
                      "rows_affected")


def quality_rule_results(spark: SparkSession, root: str) -> DataFrame:
    """The daily quality job over every date; returns the stored rule results."""
    return _job(spark, root)["dq_result"]


def quality_issue_details(spark: SparkSession, root: str) -> DataFrame:
    """The encounters that the quality job found at fault."""
    return _job(spark, root)["dq_issue_detail"]


def quality_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """The run records of the quality job."""
    return _job(spark, root)["dq_run"]


def reporting_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures beside the outcome of their quality checks."""
    tables = _job(spark, root)
    return reporting.reporting_scorecard(reporting.daily_kpis(tables["curated"]), tables["dq_run"])


def quality_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run records with what their rules found."""
    tables = _job(spark, root)
    return reporting.quality_run_report(tables["dq_run"], tables["dq_result"])
