"""Reporting marts over the curated encounter table.

Daily and monthly snapshots aggregate the fact table first; every window
afterwards runs over the small aggregated frames (one row per date, per date
and entity, or per month), never over fact rows.  Rolling frames and lags
count observed rows, not calendar days.  Ranks are dense and descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.calendar import month_start
from ferrule.functions.numeric import d2, ratio
from ferrule.operators.common import dense_rank_within, encounter_kpis, grouped, share, with_texts


def diagnosis_group(col: str = "diagnosis_code"):
    """Trimmed diagnosis, 'UNKNOWN' when null or blank; case is kept."""
    t = F.trim(F.col(col))
    return F.when(F.coalesce(F.length(t), F.lit(0)) > 0, t).otherwise(F.lit("UNKNOWN"))


def daily_kpis(enc: DataFrame) -> DataFrame:
    """One KPI row per encounter date with 7- and 30-row moving averages of volume.

    ``enc`` is read several times, so it should be stored (see ``grouped``).
    """
    figures = [
        F.count(F.lit(1)).alias("encounters"),
        F.sum("cost").alias("_total"),
        F.min("cost").alias("_min"),
        F.max("cost").alias("_max"),
        F.count_if(F.col("diagnosis_code").isNull()).alias("null_diagnosis_count"),
    ]
    entities = {f"{c}_id": f"{c}s" for c in ("patient", "practice", "clinician")}
    g = grouped(enc, ["encounter_date"], figures, entities).withColumnRenamed("encounter_date", "activity_date")
    w = Window.orderBy("activity_date")
    return g.select(
        "activity_date",
        "encounters",
        "patients",
        "practices",
        "clinicians",
        F.col("_total").cast("decimal(18,2)").alias("total_cost"),
        ratio(F.col("_total"), F.col("encounters"), 2).alias("avg_cost"),
        F.col("_min").cast("decimal(18,2)").alias("min_cost"),
        F.col("_max").cast("decimal(18,2)").alias("max_cost"),
        ratio(F.col("_total"), F.col("patients"), 2).alias("cost_per_patient"),
        ratio(F.col("_total"), F.col("practices"), 2).alias("cost_per_practice"),
        "null_diagnosis_count",
        ratio(F.col("null_diagnosis_count"), F.col("encounters"), 4).alias("null_diagnosis_rate"),
        d2(F.avg("encounters").over(w.rowsBetween(-6, 0))).alias("avg_7_rows"),
        d2(F.avg("encounters").over(w.rowsBetween(-29, 0))).alias("avg_30_rows"),
    )


def daily_kpis_approx(enc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily volume and cost with HyperLogLog estimates of the distinct entities.

    One pass with fixed-size sketches per date instead of three exact
    distinct-count expansions; intended for very large curated tables.
    """
    g = enc.groupBy(F.col("encounter_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("cost").cast("decimal(18,2)").alias("total_cost"),
        F.approx_count_distinct("patient_id", rsd).alias("patients_approx"),
        F.approx_count_distinct("practice_id", rsd).alias("practices_approx"),
        F.approx_count_distinct("clinician_id", rsd).alias("clinicians_approx"),
    )
    return g


def daily_activity_trend(kpis: DataFrame) -> DataFrame:
    """Day-over-day change in volume and cost, labelled against the 7-row average."""
    w = Window.orderBy("activity_date")
    prev = F.lag("encounters").over(w)
    change = F.col("encounters") - F.col("prev_encounters")
    label = (
        F.when(F.col("encounters") > F.col("avg_7_rows"), "Above 7D Average")
        .when(F.col("encounters") < F.col("avg_7_rows"), "Below 7D Average")
        .otherwise("At 7D Average")
    )
    return (
        kpis.select("activity_date", "encounters", "total_cost", "avg_7_rows", prev.alias("prev_encounters"),
                    F.lag("total_cost").over(w).alias("_prev_cost"))
        .select(
            "activity_date",
            "encounters",
            "total_cost",
            "avg_7_rows",
            "prev_encounters",
            change.alias("volume_change"),
            ratio(change, F.col("prev_encounters"), 4).alias("volume_change_rate"),
            (F.col("total_cost") - F.col("_prev_cost")).cast("decimal(18,2)").alias("cost_change"),
            label.alias("volume_label"),
        )
    )


def daily_practice_snapshot(enc: DataFrame) -> DataFrame:
    """Per date and practice: volume, cost, share of the day, ranks and change vs the previous active day."""
    g = encounter_kpis(enc, ["encounter_date", "practice_id"], ["patient_id", "clinician_id"])
    prev = F.lag("encounters").over(Window.partitionBy("practice_id").orderBy("encounter_date"))
    g = g.withColumn("prev_encounters", prev)
    change = F.col("encounters") - F.col("prev_encounters")
    return g.select(
        "encounter_date",
        "practice_id",
        "encounters",
        "patients",
        "clinicians",
        "total_cost",
        "avg_cost",
        ratio(F.col("total_cost"), F.col("patients"), 2).alias("cost_per_patient"),
        share(F.col("encounters"), ["encounter_date"]).alias("share_of_day"),
        dense_rank_within(["encounter_date"], F.col("encounters").desc()).alias("volume_rank"),
        dense_rank_within(["encounter_date"], F.col("total_cost").desc()).alias("cost_rank"),
        "prev_encounters",
        change.alias("volume_change"),
        ratio(change, F.col("prev_encounters"), 4).alias("volume_change_rate"),
    )


def daily_type_mix(enc: DataFrame) -> DataFrame:
    """Per date and encounter type: volume, cost, share of the day and change in share."""
    kind = ["encounter_date", "encounter_type_code"]
    g = enc.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        F.sum("cost").alias("_total"),
    )
    g = with_texts(g, enc, kind, "encounter_type_name")
    g = g.withColumn("share_of_day", share(F.col("encounters"), ["encounter_date"]))
    prev = F.lag("share_of_day").over(Window.partitionBy("encounter_type_code").orderBy("encounter_date"))
    return g.select(
        "encounter_date",
        "encounter_type_code",
        "encounter_type_name",
        "encounters",
        "patients",
        F.col("_total").cast("decimal(18,2)").alias("total_cost"),
        ratio(F.col("_total"), F.col("encounters"), 2).alias("avg_cost"),
        "share_of_day",
        (F.col("share_of_day") - prev).cast("decimal(18,4)").alias("share_change"),
    )


def daily_clinician_productivity(enc: DataFrame) -> DataFrame:
    """Per date and clinician: encounters, distinct patients and practices, cost and volume rank."""
    g = encounter_kpis(enc, ["encounter_date", "clinician_id"], ["patient_id", "practice_id"])
    return g.select(
        "encounter_date",
        "clinician_id",
        "encounters",
        "patients",
        "practices",
        "total_cost",
        "avg_cost",
        dense_rank_within(["encounter_date"], F.col("encounters").desc()).alias("volume_rank"),
    )


def daily_diagnosis_trend(enc: DataFrame) -> DataFrame:
    """Per date and diagnosis group: encounters, patients, cost and volume rank."""
    g = encounter_kpis(enc.withColumn("dx", diagnosis_group()), ["encounter_date", "dx"], ["patient_id"])
    return g.select(
        "encounter_date",
        "dx",
        "encounters",
        "patients",
        "total_cost",
        "avg_cost",
        dense_rank_within(["encounter_date"], F.col("encounters").desc()).alias("volume_rank"),
    )


def monthly_practice_ranking(enc: DataFrame) -> DataFrame:
    """Per month and practice: volume, patients, clinicians, cost and ranks within the month."""
    e = enc.withColumn("month_start", month_start(F.col("encounter_date")))
    g = encounter_kpis(e, ["month_start", "practice_id"], ["patient_id", "clinician_id"])
    return g.select(
        "month_start",
        "practice_id",
        "encounters",
        "patients",
        "clinicians",
        "total_cost",
        "avg_cost",
        dense_rank_within(["month_start"], F.col("encounters").desc()).alias("volume_rank"),
        dense_rank_within(["month_start"], F.col("total_cost").desc()).alias("cost_rank"),
    )


def monthly_type_mix(enc: DataFrame) -> DataFrame:
    """Per month and encounter type: volume, patients, cost and share of the month."""
    e = enc.withColumn("month_start", month_start(F.col("encounter_date")))
    kind = ["month_start", "encounter_type_code"]
    g = e.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient_id").alias("patients"),
        F.sum("cost").alias("_total"),
    )
    g = with_texts(g, e, kind, "encounter_type_name")
    return g.select(
        "month_start",
        "encounter_type_code",
        "encounter_type_name",
        "encounters",
        "patients",
        F.col("_total").cast("decimal(18,2)").alias("total_cost"),
        ratio(F.col("_total"), F.col("encounters"), 2).alias("avg_cost"),
        share(F.col("encounters"), ["month_start"]).alias("share_of_month"),
    )


def monthly_executive_trend(enc: DataFrame) -> DataFrame:
    """Per month: encounters, distinct patients, practices and clinicians, cost and cost per patient."""
    e = enc.withColumn("month_start", month_start(F.col("encounter_date")))
    g = encounter_kpis(e, ["month_start"], ["patient_id", "practice_id", "clinician_id"])
    return g.select(
        "month_start",
        "encounters",
        "patients",
        "practices",
        "clinicians",
        "total_cost",
        "avg_cost",
        ratio(F.col("total_cost"), F.col("patients"), 2).alias("cost_per_patient"),
    )


def reporting_scorecard(kpis: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily KPIs with the column-wise maximum of the quality runs of the same date."""
    r = runs.groupBy(F.col("metric_date").alias("activity_date")).agg(
        F.max("run_status").alias("run_status"),
        F.max("checks_run").alias("checks_run"),
        F.max("checks_failed").alias("checks_failed"),
        F.max("checks_warned").alias("checks_warned"),
    )
    return kpis.select("activity_date", "encounters", "patients", "total_cost", "null_diagnosis_rate").join(
        r, "activity_date", "left"
    )


def quality_run_report(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Every quality run with each of its rule results; runs without results are kept."""
    res = results.select(
        "metric_date", "rule_code", "dimension_1", "rule_category", "severity", "status", "metric_value", "rows_affected"
    )
    return runs.select("metric_date", "run_status", "checks_run", "checks_failed", "checks_warned").join(
        res, "metric_date", "left"
    )
