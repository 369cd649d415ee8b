"""Weekly sales before and after an operational change.

Raw weekly rows are (week_date, region, platform, segment, transactions,
sales).  Cleaning adds calendar fields (Sunday-based week numbers) and decodes
the segment code into an age band and a demographic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.calendar import sunday_week_of_year
from ferrule.functions.numeric import pct, ratio


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    seg = F.col("segment")
    last, first = F.substring(seg, -1, 1), F.substring(seg, 1, 1)
    age = (
        F.when(last == "1", "Young Adults").when(last == "2", "Middle Aged").when(last.isin("3", "4"), "Retirees")
        .otherwise("Unknown")
    )
    demo = F.when(first == "C", "Couples").when(first == "F", "Families").otherwise("Unknown")
    return raw.select(
        "week_date", "region", "platform",
        F.coalesce(seg, F.lit("Unknown")).alias("segment"),
        F.col("transactions").cast("bigint"), F.col("sales").cast("bigint"),
        sunday_week_of_year(F.col("week_date")).alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("calendar_year"),
        F.coalesce(age, F.lit("Unknown")).alias("age_band"),
        F.coalesce(demo, F.lit("Unknown")).alias("demographic"),
    )


def missing_weeks(weekly: DataFrame) -> DataFrame:
    spark = weekly.sparkSession
    weeks = spark.range(1, 54).select(F.col("id").cast("int").alias("week_number"))
    present = weekly.select("week_number").distinct()
    return weeks.join(present, "week_number", "left_anti")


def platform_sales_share(weekly: DataFrame) -> DataFrame:
    pm = weekly.groupBy("calendar_year", "month_number", "platform").agg(F.sum("sales").alias("sales"))
    pm = pm.withColumn("period_sales", F.sum("sales").over(Window.partitionBy("calendar_year", "month_number")))
    a = pm.select(F.lit("platform_month").alias("breakdown"), "calendar_year", "month_number",
                  F.col("platform").alias("group_value"), "sales", "period_sales")
    dy = weekly.groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("sales"))
    dy = dy.withColumn("period_sales", F.sum("sales").over(Window.partitionBy("calendar_year")))
    b = dy.select(F.lit("demographic_year").alias("breakdown"), "calendar_year",
                  F.lit(None).cast("int").alias("month_number"), F.col("demographic").alias("group_value"),
                  "sales", "period_sales")
    out = a.unionByName(b)
    return out.select("breakdown", "calendar_year", "month_number", "group_value",
                      F.col("sales").cast("bigint"), F.col("period_sales").cast("bigint"),
                      pct(F.col("sales"), F.col("period_sales")).alias("pct"))


def segment_contribution(weekly: DataFrame, platform: str) -> DataFrame:
    w = weekly.filter(F.lower(F.trim("platform")) == platform.strip().lower())
    g = w.groupBy("age_band", "demographic").agg(F.sum("sales").cast("bigint").alias("sales"))
    return g.withColumn("pct", pct(F.col("sales"), F.sum("sales").over(Window.partitionBy())))


def transaction_size(weekly: DataFrame) -> DataFrame:
    g = weekly.groupBy("calendar_year", "platform").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("transactions").cast("bigint").alias("transactions")
    )
    return g.withColumn("avg_transaction_size", ratio(F.col("sales"), F.col("transactions"), 2))


def before_after(weekly: DataFrame, pivot: str, windows=(4, 12)) -> DataFrame:
    """Sales in the w weeks up to and from the pivot week (the pivot counts on both sides)."""
    spark: SparkSession = weekly.sparkSession
    p = F.lit(pivot).cast("date")
    ws = spark.createDataFrame([(w,) for w in windows], "window_weeks int")
    x = weekly.select("week_date", "sales").crossJoin(F.broadcast(ws))
    lo = F.date_sub(p, F.col("window_weeks") * 7)
    hi = F.date_add(p, F.col("window_weeks") * 7)
    wd = F.col("week_date")
    g = x.groupBy("window_weeks").agg(
        F.sum(F.when((wd >= lo) & (wd <= p), F.col("sales")).otherwise(0)).cast("bigint").alias("before_sales"),
        F.sum(F.when((wd >= p) & (wd <= hi), F.col("sales")).otherwise(0)).cast("bigint").alias("after_sales"),
    )
    diff = F.col("after_sales") - F.col("before_sales")
    return ws.join(g, "window_weeks", "left").select(
        "window_weeks", F.coalesce("before_sales", F.lit(0)).alias("before_sales"),
        F.coalesce("after_sales", F.lit(0)).alias("after_sales"),
    ).select("*", (F.col("after_sales") - F.col("before_sales")).alias("difference"),
             pct(diff, F.col("before_sales")).alias("pct_change"))


# Week-number ranges compared per year: window, before (first, last), after (first, last).
YEAR_WINDOWS = [(4, 21, 24, 25, 28), (12, 13, 24, 25, 37)]


def before_after_by_year(weekly: DataFrame) -> DataFrame:
    spark: SparkSession = weekly.sparkSession
    ws = spark.createDataFrame(YEAR_WINDOWS, "window_weeks int, b0 int, b1 int, a0 int, a1 int")
    years = weekly.select("calendar_year").distinct()
    wn = F.col("week_number")
    g = weekly.select("calendar_year", "week_number", "sales").crossJoin(F.broadcast(ws)).groupBy(
        "calendar_year", "window_weeks"
    ).agg(
        F.sum(F.when(wn.between(F.col("b0"), F.col("b1")), F.col("sales")).otherwise(0)).alias("before_sales"),
        F.sum(F.when(wn.between(F.col("a0"), F.col("a1")), F.col("sales")).otherwise(0)).alias("after_sales"),
    )
    base = years.crossJoin(F.broadcast(ws.select("window_weeks")))
    r = base.join(g, ["calendar_year", "window_weeks"], "left").select(
        "calendar_year", "window_weeks",
        F.coalesce("before_sales", F.lit(0)).cast("bigint").alias("before_sales"),
        F.coalesce("after_sales", F.lit(0)).cast("bigint").alias("after_sales"),
    )
    diff = F.col("after_sales") - F.col("before_sales")
    return r.select("*", diff.alias("difference"), pct(diff, F.col("before_sales")).alias("pct_change"))


def period_totals(weekly: DataFrame) -> DataFrame:
    """Weekly rows by year and weekday, sales by region and month, and transactions by platform."""

    def group(name: str, value, total, month=None):
        return F.struct(
            F.lit(name).alias("breakdown"), value.cast("string").alias("group_value"),
            (F.lit(None) if month is None else month).cast("int").alias("month_number"), total.cast("bigint").alias("_n"),
        )

    each = weekly.select(F.inline(F.array(
        group("year", F.col("calendar_year"), F.lit(1)), group("weekday", F.date_format("week_date", "EEEE"), F.lit(1)),
        group("region_month", F.col("region"), F.col("sales"), F.col("month_number")),
        group("platform", F.col("platform"), F.col("transactions")),
    )))
    return each.groupBy("breakdown", "group_value", "month_number").agg(F.sum("_n").alias("total"))
