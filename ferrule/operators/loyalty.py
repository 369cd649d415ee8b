"""Customer spending and loyalty.

A sale is (customer_id, order_date, product_id, product_name, price), one
unit each; repeated rows count each time.  Members are (customer_id,
join_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.operators.common import tasks_for


def customer_spend(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.sum("price").cast("bigint").alias("total_spend"), F.countDistinct("order_date").alias("visit_days")
    )


def first_day_products(sales: DataFrame) -> DataFrame:
    """Distinct products bought on each customer's own first purchase day."""
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    s = sales.withColumn("_first", first).filter(F.col("order_date") == F.col("_first"))
    return s.groupBy("customer_id", "product_id").agg(F.min("product_name").alias("product_name"))


def product_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("purchases")
    )


def top_product(sales: DataFrame) -> DataFrame:
    """The most purchased product, ties by the smaller id (a top-1 report)."""
    return product_counts(sales).orderBy(F.col("purchases").desc(), "product_id").limit(1)


def favourite_products(sales: DataFrame) -> DataFrame:
    """Each customer's most bought products, ties kept."""
    c = sales.groupBy("customer_id", "product_id").agg(
        F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("purchases")
    )
    top = F.max("purchases").over(Window.partitionBy("customer_id"))
    return c.withColumn("_top", top).filter(F.col("purchases") == F.col("_top")).drop("_top")


def join_boundary_purchases(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases on the first day on or after joining and on the last day before joining."""
    s = sales.join(members, "customer_id")
    w = Window.partitionBy("customer_id")
    s = s.withColumn("_after", F.min(F.when(F.col("order_date") >= F.col("join_date"), F.col("order_date"))).over(w))
    s = s.withColumn("_before", F.max(F.when(F.col("order_date") < F.col("join_date"), F.col("order_date"))).over(w))
    side = F.when(F.col("order_date") == F.col("_after"), "after").when(F.col("order_date") == F.col("_before"), "before")
    s = s.withColumn("side", side).filter(F.col("side").isNotNull())
    return s.groupBy("customer_id", "side", "product_id").agg(
        F.min("order_date").alias("order_date"), F.count(F.lit(1)).alias("purchases")
    )


def pre_member_spend(sales: DataFrame, members: DataFrame) -> DataFrame:
    s = sales.join(members, "customer_id").filter(F.col("order_date") < F.col("join_date"))
    return s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("bigint").alias("spend"))


def loyalty_points(sales: DataFrame, bonus_products=(1,), rate: int = 10, bonus_rate: int = 20) -> DataFrame:
    pts = F.when(F.col("product_id").isin(*bonus_products), F.col("price") * bonus_rate).otherwise(F.col("price") * rate)
    return sales.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("points"))


def member_promo_points(sales: DataFrame, members: DataFrame, cutoff: str, bonus_products=(1,), week_days: int = 6) -> DataFrame:
    """Members' points with double points in their first week; purchases before ``cutoff`` only."""
    s = sales.join(members, "customer_id").filter(F.col("order_date") < F.lit(cutoff).cast("date"))
    first_week = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", week_days))
    pts = (
        F.when(first_week, F.col("price") * 20)
        .when(F.col("product_id").isin(*bonus_products), F.col("price") * 20)
        .otherwise(F.col("price") * 10)
    )
    return s.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("points"))


def membership_ledger(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale flagged Y/N by membership at purchase time ('Null' for non-members), ranked by date."""
    tasks = tasks_for(sales)
    s = sales.repartition(tasks, "customer_id").join(members.repartition(tasks, "customer_id"), "customer_id", "left")
    flag = F.when(F.col("join_date").isNull(), "Null").when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    s = s.withColumn("member", flag)
    rk = F.rank().over(Window.partitionBy("customer_id", "member").orderBy("order_date"))
    return s.select(
        "customer_id", "order_date", "product_name", F.col("price").cast("bigint"), "member",
        F.when(F.col("member") != "N", rk).cast("int").alias("ranking"),
    )
