"""Business measures over orders and order lines: retention, lead times, growth, rebates, surplus stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.calendar import month_start
from ferrule.functions.numeric import half_up, ratio

# Rebate tiers on yearly account profit: tier, lower bound (inclusive), rebate rate.
REBATE_TIERS = [
    ("None", 0.0, 0.0),
    ("Bronze", 100000.0, 0.01),
    ("Silver", 250000.0, 0.02),
    ("Gold", 500000.0, 0.03),
]


def customer_regions(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    n = F.broadcast(nation.select("n_nationkey", "n_regionkey"))
    r = F.broadcast(region.select(F.col("r_regionkey"), F.col("r_name").alias("region_name")))
    c = customer.select("c_custkey", "c_nationkey")
    return c.join(n, c["c_nationkey"] == n["n_nationkey"]).join(r, F.col("n_regionkey") == r["r_regionkey"]).select(
        F.col("c_custkey").alias("customer_id"), "region_name"
    )


def customer_retention(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Per month and region: active, new and returning customers, retained share and repeat share."""
    o = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()).select(
        F.col("o_custkey").alias("customer_id"), month_start(F.to_date("o_orderdate")).alias("month_start")
    )
    o = o.join(regions, "customer_id")
    cm = o.groupBy("customer_id", "region_name", "month_start").agg(F.count(F.lit(1)).alias("_orders"))
    first = cm.groupBy("customer_id").agg(F.min("month_start").alias("_first"))
    cm = cm.join(first, "customer_id")
    prev = cm.select("customer_id", "region_name", F.add_months("month_start", 1).alias("month_start"),
                     F.lit(True).alias("_was_active"))
    cur = cm.join(prev, ["customer_id", "region_name", "month_start"], "left")
    g = cur.groupBy("month_start", "region_name").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_first") == F.col("month_start")).alias("new_customers"),
        F.count_if(F.col("_was_active").isNotNull()).alias("_retained"),
        F.count_if(F.col("_orders") >= 2).alias("_repeat"),
    )
    last = prev.groupBy("region_name", "month_start").agg(F.count(F.lit(1)).alias("_prev_active"))
    g = g.join(last, ["region_name", "month_start"], "left")
    return g.select(
        "month_start", "region_name", "active_customers", "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        ratio(F.col("_retained"), F.col("_prev_active"), 4, 10).alias("retained_share"),
        ratio(F.col("_repeat"), F.col("active_customers"), 4, 10).alias("repeat_share"),
    )


def shipment_lead_times(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    o = orders.select("o_orderkey", "o_orderdate", "o_orderpriority")
    li = lineitem.select("l_orderkey", "l_shipdate", "l_extendedprice", "l_discount")
    j = li.join(o, li["l_orderkey"] == o["o_orderkey"]).filter(
        F.col("o_orderdate").isNotNull() & F.col("l_shipdate").isNotNull()
    )
    j = j.withColumn("lead_days", F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))).filter("lead_days >= 0")
    return j.groupBy(F.col("o_orderpriority").alias("order_priority")).agg(
        F.count(F.lit(1)).alias("lines"),
        half_up(F.avg("lead_days"), 2, 10).alias("avg_lead_days"),
        F.max("lead_days").cast("int").alias("max_lead_days"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_value"),
    )


def revenue_growth(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    o = orders.select("o_orderkey", "o_orderdate")
    li = lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
    p = part.select("p_partkey", "p_type")
    j = li.join(o, li["l_orderkey"] == o["o_orderkey"]).join(p, li["l_partkey"] == p["p_partkey"])
    m = j.groupBy(F.col("p_type").alias("product_type"), month_start(F.to_date("o_orderdate")).alias("month_start")).agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")
    )
    prev = m.select(F.col("product_type").alias("_type"), F.add_months("month_start", 1).alias("_month"),
                    F.col("revenue").alias("prev_revenue"))
    same = F.col("product_type").eqNullSafe(F.col("_type")) & (F.col("month_start") == F.col("_month"))
    r = m.join(prev, same, "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return r.select("product_type", "month_start", "revenue", "prev_revenue", change.alias("revenue_change"),
                    (F.try_divide(change, F.col("prev_revenue")) * 100).alias("change_pct"))


def rebate_tier_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REBATE_TIERS, "tier string, lower_bound double, rebate_rate double")


def rebate_tiers(issued: DataFrame, unissued: DataFrame, tiers: DataFrame) -> DataFrame:
    """Profit per account over issued and unissued order lines, its tier and rebate.

    Both inputs are (account_id, order_year, profit) lines; tiers are a small
    table of lower bounds, matched by a broadcast range condition.  Accounts
    below the lowest bound stay, without a tier and with no rebate.
    """
    lines = issued.withColumn("issued", F.lit(True)).unionByName(unissued.withColumn("issued", F.lit(False)))
    acc = lines.groupBy("account_id", "order_year").agg(
        F.sum(F.when(F.col("issued"), F.col("profit")).otherwise(0.0)).alias("issued_profit"),
        F.sum(F.when(~F.col("issued"), F.col("profit")).otherwise(0.0)).alias("unissued_profit"),
        F.sum("profit").alias("profit"),
    )
    t = tiers.select("tier", "lower_bound", "rebate_rate")
    ordered = F.broadcast(t)
    j = acc.join(ordered, acc["profit"] >= ordered["lower_bound"], "left")
    best = j.groupBy("account_id", "order_year").agg(F.max_by(F.struct("tier", "rebate_rate"), "lower_bound").alias("_t"),
                                                     F.first("issued_profit").alias("issued_profit"),
                                                     F.first("unissued_profit").alias("unissued_profit"),
                                                     F.first("profit").alias("profit"))
    return best.select(
        "account_id", "order_year", F.round("issued_profit", 2).alias("issued_profit"),
        F.round("unissued_profit", 2).alias("unissued_profit"), F.round("profit", 2).alias("profit"),
        F.col("_t.tier").alias("tier"), F.coalesce("_t.rebate_rate", F.lit(0.0)).alias("rebate_rate"),
        F.round(F.col("profit") * F.coalesce("_t.rebate_rate", F.lit(0.0)), 2).alias("rebate_amount"),
    )


def normalise_code(c) -> F.Column:
    """Product codes compare upper-cased with spaces and inner blanks removed."""
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", ""))


def overstock_matches(order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Order lines whose normalised product code is in the surplus stock list."""
    s = stock.select(normalise_code(F.col("product_code")).alias("_code"), "surplus_qty").groupBy("_code").agg(
        F.sum("surplus_qty").alias("surplus_qty")
    )
    o = order_lines.withColumn("_code", normalise_code(F.col("product_code")))
    return o.join(s, "_code").withColumnRenamed("_code", "normalised_code")


def cohort_value(orders: DataFrame) -> DataFrame:
    """Per month of the first order and months since: customers who ordered, their revenue, and value per customer so far.

    Orders are summed by customer and month first; months in which nobody of a cohort ordered have no row.
    """
    month = F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1
    used = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    months = used.groupBy("o_custkey", month.alias("_month")).agg(F.sum(F.coalesce("o_totalprice", F.lit(0))).alias("_spent"))
    months = months.withColumn("_first", F.min("_month").over(Window.partitionBy("o_custkey")))
    g = months.groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_spent").cast("double").alias("revenue")
    )
    so_far = Window.partitionBy("_first").orderBy("months_since")
    customers = F.first("active_customers").over(so_far)  # all of them ordered in their first month
    return g.select(
        F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int"), customers.alias("cohort_customers"), "active_customers", "revenue",
        (F.sum("revenue").over(so_far) / customers).alias("value_to_date"),
    )
