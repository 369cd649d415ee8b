"""Customer node allocation and transaction ledger analysis.

Transactions are (customer_id, txn_date, txn_type, txn_amount) with types
deposit, purchase and withdrawal; deposits add to the balance and the other
types subtract.  Allocations are (customer_id, region_name, node_id,
start_date, end_date) with 9999-12-31 marking an open allocation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.calendar import month_start
from ferrule.functions.numeric import int_div, pct
from ferrule.operators.common import exact_percentiles

OPEN_END = "9999-12-31"


def type_summary(txns: DataFrame) -> DataFrame:
    """Count and total amount per transaction type."""
    return txns.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").cast("bigint").alias("total_amount")
    )


def deposit_profile(txns: DataFrame) -> DataFrame:
    """Integer mean deposit count and deposit total over depositing customers."""
    per = txns.filter(F.col("txn_type") == "deposit").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("txn_amount").alias("_s")
    )
    g = per.agg(F.count(F.lit(1)).alias("depositors"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return g.select(
        "depositors",
        int_div(F.col("_n"), F.col("depositors")).cast("bigint").alias("avg_deposit_count"),
        int_div(F.col("_s"), F.col("depositors")).cast("bigint").alias("avg_deposit_amount"),
    )


def active_customers(txns: DataFrame) -> DataFrame:
    """Per month: customers with more than one deposit and exactly one purchase or one withdrawal."""
    t = F.col("txn_type")
    per = txns.groupBy("customer_id", month_start(F.col("txn_date")).alias("month_start")).agg(
        F.count_if(t == "deposit").alias("_d"), F.count_if(t == "purchase").alias("_p"),
        F.count_if(t == "withdrawal").alias("_w"),
    )
    q = per.filter((F.col("_d") > 1) & ((F.col("_p") == 1) | (F.col("_w") == 1)))
    return q.groupBy("month_start").agg(F.count(F.lit(1)).alias("customers"))


def closing_balances(txns: DataFrame) -> DataFrame:
    """Per customer and active month: net movement and running closing balance."""
    signed = F.when(F.col("txn_type") == "deposit", F.col("txn_amount")).otherwise(-F.col("txn_amount"))
    m = txns.groupBy("customer_id", month_start(F.col("txn_date")).alias("month_start")).agg(
        F.sum(signed).cast("bigint").alias("net_amount")
    )
    w = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("closing_balance", F.sum("net_amount").over(w).cast("bigint"))


def first_balance_split(balances: DataFrame) -> DataFrame:
    """Share of customers whose first active month closes below zero, and above zero."""
    first = balances.groupBy("customer_id").agg(F.min_by("closing_balance", "month_start").alias("_b"))
    g = first.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_b") < 0).alias("_neg"),
        F.count_if(F.col("_b") > 0).alias("_pos"),
    )
    return g.select(
        "customers", pct(F.col("_neg"), F.col("customers")).alias("negative_pct"),
        pct(F.col("_pos"), F.col("customers")).alias("positive_pct"),
    )


def reallocation_stats(allocations: DataFrame) -> DataFrame:
    """Per region: allocations, customers, nodes, and mean and percentiles of days until reallocation."""
    base = allocations.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("allocations"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("node_id").alias("nodes"),
    )
    closed = allocations.filter(F.col("end_date") != F.lit(OPEN_END).cast("date")).withColumn(
        "days", F.datediff("end_date", "start_date")
    )
    mean = closed.groupBy("region_name").agg(
        int_div(F.sum("days"), F.count(F.lit(1))).cast("bigint").alias("avg_days")
    )
    pcts = exact_percentiles(closed, ["region_name"], "days", [0.5, 0.8, 0.95], ["p50_days", "p80_days", "p95_days"])
    return base.join(mean, "region_name", "left").join(pcts, "region_name", "left")
