"""Monthly measurements of audience interests, cleaned and matched with their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import half_up

#: Months in which an interest must be measured to count as stable.
STABLE_MONTHS = 6


def measured(metrics: DataFrame) -> DataFrame:
    """Measurements with ``month_start`` and a numeric ``interest_id``, null where the text gives none."""
    month, year = F.trim("month"), F.trim("year")
    real = month.rlike("^(0?[1-9]|1[0-2])$") & year.rlike("^[0-9]{4}$") & (F.lower(F.trim("month_year")) != "null")
    first = F.when(real, F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lit("01")).try_cast("date"))
    digits = F.trim("interest_id")
    number = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
    return metrics.withColumn("month_start", first).withColumn("interest_id", number)


def interest_history(metrics: DataFrame, interests: DataFrame) -> DataFrame:
    """Measurements of described interests; ``before_creation`` marks those dated before the interest existed."""
    rows = measured(metrics).join(interests, "interest_id")
    return rows.select(
        "record_id", "month_start", "interest_id", "composition", "index_value", "ranking", "percentile_ranking",
        "interest_name", "interest_summary", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
        (F.col("month_start").cast("timestamp_ntz") < F.col("created_at").cast("timestamp_ntz")).alias("before_creation"),
    )


def stable(history: DataFrame) -> DataFrame:
    """The rows of interests measured in enough months."""
    enough = history.groupBy("interest_id").agg(F.countDistinct("month_start").alias("_months")).filter(
        F.col("_months") >= STABLE_MONTHS
    )
    return history.join(enough.select("interest_id"), "interest_id", "left_semi")


def _numbered(rows: DataFrame, count: int, *order: Column) -> DataFrame:
    """The first ``count`` rows with their position; only these are ordered in one task."""
    first = rows.orderBy(*order).limit(count)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def composition_extremes(history: DataFrame, count: int = 10) -> DataFrame:
    """The highest and the lowest monthly compositions among stable interests."""
    pairs = stable(history).groupBy("month_start", "interest_id").agg(
        F.max("composition").alias("max_composition"), F.min("interest_name").alias("interest_name")
    )
    ties = (F.col("month_start").asc_nulls_last(), F.col("interest_id"))
    top = _numbered(pairs, count, F.desc("max_composition"), *ties).withColumn("extreme", F.lit("top"))
    bottom = _numbered(pairs, count, F.asc("max_composition"), *ties).withColumn("extreme", F.lit("bottom"))
    return top.union(bottom).select("extreme", "position", "month_start", "interest_id", "interest_name", "max_composition")


def worst_ranked(history: DataFrame, count: int = 5) -> DataFrame:
    """The stable interests that rank furthest down on average."""
    means = stable(history).groupBy("interest_id").agg(
        F.avg("ranking").alias("_mean"), F.sum(F.col("ranking").cast("decimal(20,0)")).alias("_sum"),
        F.count("ranking").alias("_n"), F.min("interest_name").alias("interest_name"),
    )
    worst = _numbered(means, count, F.desc("_mean"), F.col("interest_id"))
    return worst.select("position", "interest_id", "interest_name", half_up(F.try_divide("_sum", "_n"), 2).alias("mean_ranking"))


def reconciliation(metrics: DataFrame, interests: DataFrame) -> DataFrame:
    """Every interest on either side, where it is present, and whether it was measured in every month."""
    rows = measured(metrics).filter(F.col("interest_id").isNotNull())
    all_months = rows.agg(F.countDistinct("month_start").alias("_all"))
    counts = rows.groupBy("interest_id").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("month_start").alias("months"))
    both = counts.join(interests.select("interest_id", "interest_name", F.lit(True).alias("_described")), "interest_id", "full")
    presence = F.when(F.col("records").isNull(), "map only").when(F.col("_described").isNull(), "metrics only").otherwise("both")
    months = F.coalesce("months", F.lit(0))
    return both.crossJoin(F.broadcast(all_months)).select(  # one row
        "interest_id", presence.alias("presence"), "interest_name", F.coalesce("records", F.lit(0)).alias("records"),
        months.alias("months"), ((months == F.col("_all")) & (months > 0)).alias("every_month"),
    )


def monthly_summary(metrics: DataFrame, interests: DataFrame, count: int = 10) -> DataFrame:
    """Measurements received and dropped each month, and the mean of the highest average compositions."""
    rows = measured(metrics)
    known = interests.select("interest_id", F.lit(True).alias("_described"))
    exact = [F.col(c).cast("string").cast("decimal(20,8)") for c in ("composition", "index_value")]
    average = F.when(F.col("_described"), half_up(F.try_divide(*exact), 2))
    rated = rows.join(known, "interest_id", "left").withColumn("_average", average)
    # equal averages are counted first, so that a month has few rows to order
    values = rated.filter(F.col("_average").isNotNull()).groupBy("month_start", "_average").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("month_start").orderBy(F.desc("_average")).rowsBetween(Window.unboundedPreceding, -1)
    used = F.least(F.col("_n"), F.greatest(F.lit(0), count - F.coalesce(F.sum("_n").over(higher), F.lit(0))))
    top = values.withColumn("_used", used).groupBy("month_start").agg(
        half_up(F.try_divide(F.sum(F.col("_average") * F.col("_used")), F.sum("_used")), 2, 10).alias("top_mean")
    )
    summary = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("interest_id").isNull()).alias("dropped_records"),
        F.countDistinct("interest_id").alias("interests"),
    )
    return summary.join(top.withColumnRenamed("month_start", "_month"), F.col("month_start").eqNullSafe(F.col("_month")), "left").drop("_month")
