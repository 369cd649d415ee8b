"""Delivery operations: cleaning raw order and run records, runner performance and revenue.

Raw order items are (order_id, customer_id, pizza_id, exclusions, extras,
order_time) with comma-separated topping lists; raw runs are (order_id,
runner_id, pickup_time, distance, duration, cancellation) as text, where
blank and the word 'null' mean missing, distances may carry 'km' and
durations 'min', 'mins', 'minute' or 'minutes'.  An order is delivered when
its cleaned cancellation is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.numeric import d2, half_up, pct

# Base price per product and the charge per extra topping.
PRICES = [(1, 12), (2, 10)]
EXTRA_CHARGE = 1


def null_sentinel(c: Column) -> Column:
    """Text with blank and the word 'null' (any case) mapped to null."""
    t = F.trim(c)
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "null"), F.lit(None).cast("string")).otherwise(t)


def id_list(c: Column) -> Column:
    """A comma-separated id list as an array of ints (null stays null)."""
    parts = F.split(null_sentinel(c), ",")
    return F.filter(F.transform(parts, lambda p: F.trim(p).try_cast("int")), lambda x: x.isNotNull())


def clean_items(items: DataFrame) -> DataFrame:
    return items.select(
        "order_id", "customer_id", "pizza_id",
        id_list(F.col("exclusions")).alias("exclusions"),
        id_list(F.col("extras")).alias("extras"),
        F.col("order_time").cast("timestamp_ntz").alias("order_time"),
    )


def clean_runs(runs: DataFrame) -> DataFrame:
    dist = F.regexp_replace(null_sentinel(F.col("distance")), r"(?i)\s*km$", "")
    dur = F.regexp_replace(null_sentinel(F.col("duration")), r"(?i)\s*(minutes|minute|mins|min)$", "")
    return runs.select(
        "order_id", "runner_id",
        F.to_timestamp_ntz(null_sentinel(F.col("pickup_time"))).alias("pickup_time"),
        dist.try_cast("double").alias("distance_km"),
        dur.try_cast("int").alias("duration_min"),
        null_sentinel(F.col("cancellation")).alias("cancellation"),
    )


def cleaned_orders(items: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per order item with its cleaned run and a delivered flag."""
    r = clean_runs(runs)
    return clean_items(items).join(r, "order_id", "left").withColumn(
        "delivered", F.col("runner_id").isNotNull() & F.col("cancellation").isNull()
    )


def _order_level(items: DataFrame, runs: DataFrame) -> DataFrame:
    it = clean_items(items).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.coalesce(F.size("extras"), F.lit(0))).alias("extras"),
        F.sum(F.when(F.col("pizza_id") == 1, PRICES[0][1]).when(F.col("pizza_id") == 2, PRICES[1][1]).otherwise(0)).alias("base_revenue"),
    )
    r = clean_runs(runs).withColumn("delivered", F.col("cancellation").isNull())
    o = r.join(it, "order_id", "left")
    speed = d2(F.try_divide(F.col("distance_km") * 60, F.col("duration_min")))
    mins = F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time"))
    return o.withColumn("speed_kmh", speed).withColumn("pickup_minutes", mins)


def runner_performance(items: DataFrame, runs: DataFrame) -> DataFrame:
    o = _order_level(items, runs)
    d = F.col("delivered")
    g = o.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(d).alias("delivered_orders"),
        F.avg(F.when(d, F.col("pickup_minutes"))).alias("_pickup"),
        F.avg(F.when(d, F.col("speed_kmh"))).alias("_speed"),
        F.max(F.when(d, F.col("duration_min"))).alias("_dmax"),
        F.min(F.when(d, F.col("duration_min"))).alias("_dmin"),
    )
    return g.select(
        "runner_id", "orders", "delivered_orders", pct(F.col("delivered_orders"), F.col("orders")).alias("success_pct"),
        half_up(F.col("_pickup"), 2).alias("avg_pickup_minutes"), half_up(F.col("_speed"), 2).alias("avg_speed_kmh"),
        (F.col("_dmax") - F.col("_dmin")).alias("duration_spread_min"),
    )


def revenue_report(items: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per delivered order, rated or not: times, speed, item count and revenue (base price plus extra charges)."""
    o = _order_level(items, runs).filter("delivered")
    o = o.join(ratings.select("order_id", "rating"), "order_id", "left")
    rev = F.col("base_revenue") + F.col("extras") * EXTRA_CHARGE
    return o.select(
        "order_id", "customer_id", "runner_id", "rating", "order_time", "pickup_time", "pickup_minutes",
        "duration_min", "speed_kmh", F.col("items").alias("item_count"), F.col("base_revenue").cast("bigint"),
        (F.col("extras") * EXTRA_CHARGE).cast("bigint").alias("extra_charges"), rev.cast("bigint").alias("revenue"),
    )
