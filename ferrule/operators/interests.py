"""Audience interest metrics by month.

A metric row is (month_start, interest_id, composition, index_value,
ranking, percentile_ranking).  Coverage is an interest's number of distinct
months; an interest is stable when its coverage is at least six.  Average
composition is composition divided by index value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import half_up, pct


def coverage(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("interest_id").agg(F.countDistinct("month_start").alias("coverage"))


def coverage_distribution(metrics: DataFrame) -> DataFrame:
    g = coverage(metrics).groupBy("coverage").agg(F.count(F.lit(1)).alias("interests"))
    w = Window.orderBy(F.col("coverage").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        F.col("coverage").cast("int"), "interests",
        pct(F.sum("interests").over(w), F.sum("interests").over(Window.partitionBy())).alias("cumulative_pct"),
    )


def with_stability(metrics: DataFrame, min_months: int = 6) -> DataFrame:
    """Metrics with ``stable``; rows without an interest count together as one interest."""
    months = coverage(metrics).withColumnRenamed("interest_id", "_interest")
    both = metrics.join(months, F.col("interest_id").eqNullSafe(F.col("_interest"))).drop("_interest")
    return both.withColumn("stable", F.col("coverage") >= min_months)


def stable_interest_pruning(metrics: DataFrame, min_months: int = 6) -> DataFrame:
    m = with_stability(metrics, min_months)
    g = m.groupBy("month_start").agg(
        F.count_if("stable").alias("kept_rows"), F.count_if(~F.col("stable")).alias("removed_rows"),
        F.countDistinct(F.when(F.col("stable"), F.struct("interest_id"))).alias("stable_interests"),
    )
    g = g.filter((F.col("kept_rows") > 0) & (F.col("removed_rows") > 0))
    return g.select("month_start", "kept_rows", "removed_rows",
                    pct(F.col("removed_rows"), F.col("kept_rows")).alias("removed_pct"), "stable_interests")


def _avg_composition(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("_avg", F.try_divide(F.col("composition"), F.col("index_value")))


def monthly_top_interests(metrics: DataFrame, k: int = 10) -> DataFrame:
    m = _avg_composition(metrics)
    rk = F.rank().over(Window.partitionBy("month_start").orderBy(F.col("_avg").desc()))
    top = m.withColumn("month_rank", rk.cast("int")).filter(F.col("month_rank") <= k)
    top = top.withColumn("appearances", F.count(F.lit(1)).over(Window.partitionBy("interest_id")))
    return top.select("month_start", F.col("interest_id").cast("bigint"), "month_rank",
                      half_up(F.col("_avg"), 2, 10).alias("avg_composition"), "appearances")


def interest_volatility(metrics: DataFrame, k: int = 5, min_months: int = 6) -> DataFrame:
    m = with_stability(metrics, min_months).filter("stable")
    sd = m.groupBy("interest_id").agg(half_up(F.stddev_samp("percentile_ranking"), 2, 10).alias("sd"))
    top = sd.orderBy(F.col("sd").desc_nulls_last(), "interest_id").limit(k).withColumnRenamed("interest_id", "_interest")
    x = m.join(F.broadcast(top), F.col("interest_id").eqNullSafe(F.col("_interest")))
    w = Window.partitionBy("interest_id")
    x = x.withColumn("_min", F.min("percentile_ranking").over(w)).withColumn("_max", F.max("percentile_ranking").over(w))
    ext = F.array(
        F.when(F.col("percentile_ranking") == F.col("_min"), F.lit("min")),
        F.when(F.col("percentile_ranking") == F.col("_max"), F.lit("max")),
    )
    x = x.select("*", F.explode(F.array_compact(ext)).alias("extreme"))
    return x.select(F.col("interest_id").cast("bigint"), "sd", "extreme", "month_start",
                    half_up(F.col("percentile_ranking"), 2, 10).alias("percentile_ranking"))


def interest_rolling_leader(metrics: DataFrame, start: str, end: str) -> DataFrame:
    m = _avg_composition(metrics)
    lead = m.groupBy("month_start").agg(F.min_by(F.struct("interest_id", "_avg"),
                                                 F.struct((-F.col("_avg")).alias("a"), F.col("interest_id").alias("i"))).alias("_l"))
    lead = lead.select("month_start", F.col("_l.interest_id").cast("bigint").alias("interest_id"),
                       half_up(F.col("_l._avg"), 2, 10).alias("max_value"))
    w = Window.orderBy("month_start")
    label = F.concat(F.col("interest_id").cast("string"), F.lit(": "), F.col("max_value").cast("string"))
    lead = lead.withColumn("_label", label)
    out = lead.select(
        "month_start", "interest_id", "max_value",
        half_up(F.avg("max_value").over(w.rowsBetween(-2, 0)), 2, 10).alias("rolling_avg"),
        F.lag("_label", 1).over(w).alias("one_month_ago"),
        F.lag("_label", 2).over(w).alias("two_months_ago"),
    )
    return out.filter(F.col("month_start").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
