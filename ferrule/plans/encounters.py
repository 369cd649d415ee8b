"""Named queries of the encounter platform over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame.  The curated table is rebuilt from the raw feed
lines by the ingest rules, so every mart grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import demand, forecast, ingest, reporting, segments
from ferrule.session import stored
from ferrule.sources.tables import read_table

FEED_COLUMNS = ["source_file_name", "line_number", *ingest.RAW_FIELDS]


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encounter_feed", *FEED_COLUMNS)


def encounter_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "encounter_types", "encounter_type_code", "encounter_type_name", "is_active")


def practices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "practices")


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated encounter table rebuilt from every feed file."""
    return ingest.curate(feed(spark, root), encounter_types(spark, root))


def stored_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated table, stored, for reports that read it several times."""
    return stored(curated(spark, root), "curated")


def encounter_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine(feed(spark, root), encounter_types(spark, root))


def encounter_curated(spark: SparkSession, root: str) -> DataFrame:
    return curated(spark, root)


def encounter_version_history(spark: SparkSession, root: str) -> DataFrame:
    """What each encounter said at any date, so that past reports can be reproduced."""
    return ingest.version_history(ingest.conform(feed(spark, root), encounter_types(spark, root)))


def encounter_load_log(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_log(feed(spark, root), encounter_types(spark, root))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.pending_files(
        read_table(spark, root, "encounter_feed", "source_file_name"), read_table(spark, root, "load_attempts")
    )


def encounter_enriched(spark: SparkSession, root: str) -> DataFrame:
    return demand.enrich(curated(spark, root))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_demand(stored_curated(spark, root))


def practice_capacity(spark: SparkSession, root: str) -> DataFrame:
    return demand.practice_capacity(stored_curated(spark, root))


def clinician_workload(spark: SparkSession, root: str) -> DataFrame:
    return demand.clinician_workload(stored_curated(spark, root))


def diagnosis_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.diagnosis_demand(stored_curated(spark, root))


def encounter_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return demand.encounter_type_mix(stored_curated(spark, root))


def weekday_demand_pattern(spark: SparkSession, root: str) -> DataFrame:
    return demand.weekday_demand_pattern(curated(spark, root))


def daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.daily_forecast(curated(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_backtest(curated(spark, root))


def practice_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.practice_forecast(curated(spark, root))


def scenario_practice_pressure(spark: SparkSession, root: str) -> DataFrame:
    return forecast.scenario_practice_pressure(curated(spark, root))


def scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecast.scenario_summary(curated(spark, root))


def patient_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.patient_segments(curated(spark, root).repartition("patient_id"))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_summary(patient_segments(spark, root))


def high_value_patients(spark: SparkSession, root: str) -> DataFrame:
    return segments.high_value_patients(patient_segments(spark, root))


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_distribution(patient_segments(spark, root))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_kpis(stored_curated(spark, root))


def daily_kpis_approx(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_kpis_approx(curated(spark, root))


def daily_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_activity_trend(daily_kpis(spark, root))


def daily_practice_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_practice_snapshot(stored_curated(spark, root))


def daily_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_type_mix(stored_curated(spark, root))


def daily_clinician_productivity(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_clinician_productivity(stored_curated(spark, root))


def daily_diagnosis_trend(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_diagnosis_trend(stored_curated(spark, root))


def monthly_practice_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reporting.monthly_practice_ranking(stored_curated(spark, root))


def monthly_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reporting.monthly_type_mix(stored_curated(spark, root))


def monthly_executive_trend(spark: SparkSession, root: str) -> DataFrame:
    return reporting.monthly_executive_trend(stored_curated(spark, root))


def patient_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    from ferrule.operators import churn

    return churn.churn_risk(curated(spark, root))


def practice_patient_panel(spark: SparkSession, root: str) -> DataFrame:
    """How many patients each practice looks after, month by month, for capacity planning."""
    return demand.patient_panel(ingest.conform(feed(spark, root), encounter_types(spark, root)))


def daily_count_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """What recent days will count once all late files are in, so that unfinished days don't look quiet."""
    lines = feed(spark, root)
    first = ingest.conform(lines, encounter_types(spark, root)).groupBy(*ingest.BUSINESS_KEY).agg(F.min("file_order_date").alias("arrived"))
    return forecast.count_nowcast(first, lines.agg(F.max(ingest.file_date_of(F.col("source_file_name"))).alias("_latest")))
