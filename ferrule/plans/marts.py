"""Rebuild and store every reporting, demand, forecast, scenario and segment mart.

The curated table is built once and stored, which also cuts the lineage the
sixteen marts would otherwise each recompute; every mart then replaces its
stored contents as a whole, so a repeated run stores identical marts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import demand, forecast, reporting, segments
from ferrule.operators.common import tasks_for
from ferrule.plans import encounters, storage
from ferrule.session import run_folder

MARTS = {
    "daily_kpis": reporting.daily_kpis,
    "daily_practice_snapshot": reporting.daily_practice_snapshot,
    "daily_type_mix": reporting.daily_type_mix,
    "daily_clinician_productivity": reporting.daily_clinician_productivity,
    "daily_diagnosis_trend": reporting.daily_diagnosis_trend,
    "monthly_practice_ranking": reporting.monthly_practice_ranking,
    "monthly_type_mix": reporting.monthly_type_mix,
    "daily_demand": demand.daily_demand,
    "practice_capacity": demand.practice_capacity,
    "clinician_workload": demand.clinician_workload,
    "diagnosis_demand": demand.diagnosis_demand,
    "encounter_type_mix": demand.encounter_type_mix,
    "daily_forecast": forecast.daily_forecast,
    "practice_forecast": forecast.practice_forecast,
    "scenario_practice_pressure": forecast.scenario_practice_pressure,
    "patient_segments": segments.patient_segments,
}

#: What the marts read of the curated table.
COLUMNS = [
    "encounter_date", "patient_id", "practice_id", "clinician_id", "encounter_type_code", "encounter_type_name", "diagnosis_code", "cost",
]


def refresh_marts(spark: SparkSession, enc: DataFrame, store: str, parallel_jobs: int = 4) -> DataFrame:
    """Store the curated table, then ``write_marts`` from it."""
    storage.overwrite(enc, store, "curated_snapshot")
    return write_marts(storage.read(spark, store, "curated_snapshot"), store, parallel_jobs)


def write_marts(enc: DataFrame, store: str, parallel_jobs: int = 4) -> DataFrame:
    """Overwrite each mart under ``store``/marts; returns (mart_name, row_count) of the stored marts.

    ``enc`` is a stored curated table.  The marts only read that table and never each other, so up to
    ``parallel_jobs`` of their writes run as concurrent Spark jobs; each is a
    small job that alone would leave most executor slots idle.

    Most marts count different patients.  The encounters are brought together by
    patient once and kept so, or each mart would send all of them on again.
    """
    spark = enc.sparkSession
    by_patient = enc.select(*COLUMNS).repartition(tasks_for(enc), "patient_id").persist()

    def write(name: str) -> None:
        storage.replace(MARTS[name](by_patient), f"{store}/marts", name)

    try:
        by_patient.count()  # fills it before several jobs need it
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for done in [pool.submit(write, name) for name in MARTS]:
                done.result()
    finally:
        by_patient.unpersist()
    counts = None
    for name in MARTS:
        c = storage.read(spark, f"{store}/marts", name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_marts(spark, encounters.curated(spark, root), run_folder(spark, "marts"))
