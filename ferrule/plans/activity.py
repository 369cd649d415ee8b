"""Monthly activity kept current day by day, with exact counts of patients, practices and clinicians.

Distinct counts of days do not add up to those of a month.  So each day's ids are
stored as bitmaps, which a month merges: a new or corrected day updates its month
without another look at the month's encounters.  A bitmap holds 32,768 neighbouring
ids in 4 KB, which suits ids that were given out in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.calendar import month_start
from ferrule.functions.numeric import ratio
from ferrule.plans import encounters, storage
from ferrule.session import run_folder, stored

#: What is counted, by the column that identifies it.
COUNTED = {"patients": "patient_id", "practices": "practice_id", "clinicians": "clinician_id"}
IDS, TOTALS = "activity_ids", "activity_totals"


def daily_ids(enc: DataFrame) -> DataFrame:
    """The ids seen on each date, as one bitmap for each kind and range of ids."""
    kinds = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(c).cast("bigint").alias("_id")) for name, c in COUNTED.items()])
    ids = enc.select("encounter_date", F.inline(kinds)).filter(F.col("_id").isNotNull())
    return ids.groupBy("encounter_date", "kind", F.bitmap_bucket_number("_id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_id")).alias("ids")
    )


def daily_totals(enc: DataFrame) -> DataFrame:
    return enc.groupBy("encounter_date").agg(F.count(F.lit(1)).alias("encounters"), F.sum("cost").alias("cost"))


def store_days(enc: DataFrame, store: str) -> None:
    """Store the dates of ``enc``, which holds all their encounters; they replace what was stored for those dates."""
    spark = enc.sparkSession
    for name, rows in ((TOTALS, daily_totals(enc)), (IDS, daily_ids(enc))):
        rows = stored(rows.withColumn("month_start", month_start(F.col("encounter_date"))), name)
        known = storage.read(spark, store, name)
        if known is not None:
            dates = rows.select("encounter_date", "month_start").distinct()  # bounded by the calendar
            same_months = known.join(F.broadcast(dates.select("month_start").distinct()), "month_start", "left_semi")
            rows = rows.unionByName(same_months.join(F.broadcast(dates), ["encounter_date", "month_start"], "left_anti"))
        storage.overwrite_partitions(rows, store, name, ["month_start"])


def monthly_trend(spark: SparkSession, store: str) -> DataFrame:
    """Per month: encounters, distinct patients, practices and clinicians, and cost, from the stored days."""
    merged = storage.read(spark, store, IDS).groupBy("month_start", "kind", "id_range").agg(F.bitmap_or_agg("ids").alias("ids"))
    count = F.bitmap_count("ids")
    distinct = merged.groupBy("month_start").agg(
        *[F.sum(F.when(F.col("kind") == name, count).otherwise(0)).alias(name) for name in COUNTED]
    )
    totals = storage.read(spark, store, TOTALS).groupBy("month_start").agg(
        F.sum("encounters").alias("encounters"), F.sum("cost").alias("_cost")
    )
    return totals.join(distinct, "month_start").select(
        "month_start", "encounters", *COUNTED, F.col("_cost").cast("decimal(18,2)").alias("total_cost"),
        ratio(F.col("_cost"), F.col("encounters"), 2).alias("avg_cost"), ratio(F.col("_cost"), F.col("patients"), 2).alias("cost_per_patient"),
    )


def monthly_trend_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store all days but the last, then the last alone as a nightly run does, and return the monthly trend."""
    enc = stored(encounters.curated(spark, root).select("encounter_date", *COUNTED.values(), "cost"), "activity")
    store, last = run_folder(spark, "activity"), enc.agg(F.max("encounter_date")).first()[0]
    store_days(enc.filter(F.col("encounter_date") < last), store)
    store_days(enc.filter(F.col("encounter_date") == last), store)
    return monthly_trend(spark, store)
