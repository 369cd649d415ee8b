"""Retail sales lines and baskets.

A line is (txn_id, prod_id, qty, price, discount, member, product_name,
segment_name, category_name); revenue is qty x price before discount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import int_div, pct
from ferrule.operators.common import ROWS_PER_TASK, exact_percentiles, global_dense_ranks, tasks_for
from ferrule.session import stored


def _revenue():
    """Line revenue: quantity times unit price, before discount."""
    return F.col("qty") * F.col("price")


def product_sales_totals(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("prod_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum(_revenue()).cast("bigint").alias("total_revenue"),
        F.sum(F.col("qty") * F.col("discount")).cast("bigint").alias("total_discount"),
    )
    return global_dense_ranks(g, {"revenue_rank": "total_revenue"})


def basket_stats(lines: DataFrame) -> DataFrame:
    lines = stored(lines.select("txn_id", "prod_id", "discount"), "basket-lines")
    per = lines.repartition(tasks_for(lines), "txn_id").groupBy("txn_id").agg(F.countDistinct("prod_id").alias("_p"))
    t = per.agg(F.count(F.lit(1)).alias("transactions"), F.sum("_p").alias("_sp"))
    d = lines.agg(F.sum("discount").alias("_sd"), F.count(F.lit(1)).alias("_lines"))
    return t.crossJoin(d).select(
        "transactions",
        int_div(F.col("_sp"), F.col("transactions")).cast("bigint").alias("avg_products"),
        int_div(F.col("_sd"), F.col("_lines")).cast("bigint").alias("avg_line_discount"),
    )


def line_revenue_quartiles(lines: DataFrame) -> DataFrame:
    r = lines.select(_revenue().alias("revenue"), F.lit(1).alias("_all"))
    return exact_percentiles(r, ["_all"], "revenue", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("_all")


def line_revenue_quartiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; rank error about 1/accuracy of the line count."""
    q = lines.agg(F.percentile_approx(_revenue(), [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def member_split(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("member").agg(F.count(F.lit(1)).alias("_n"), F.sum(_revenue()).alias("_r"))
    total = F.sum("_n").over(Window.partitionBy())
    return g.select("member", pct(F.col("_n"), total).alias("line_pct"),
                    int_div(F.col("_r"), F.col("_n")).cast("bigint").alias("avg_line_revenue"))


def hierarchy_best_sellers(lines: DataFrame) -> DataFrame:
    """Totals of each segment and category with its best-selling products, ties kept.

    Lines are first summed by product, so they are read once and only product totals are compared.
    """
    levels = F.array(
        F.struct(F.lit("segment").alias("level"), F.col("segment_name").alias("group_name")),
        F.struct(F.lit("category").alias("level"), F.col("category_name").alias("group_name")),
    )
    products = stored(lines.groupBy("prod_id", "product_name", "segment_name", "category_name").agg(
        F.sum("qty").alias("qty"), F.sum(_revenue()).alias("revenue"), F.sum("discount").alias("discount"),
    ), "product-totals")
    x = products.select("prod_id", "product_name", "qty", "revenue", "discount", F.inline(levels))
    per_prod = x.groupBy("level", "group_name", "prod_id").agg(
        F.min("product_name").alias("product_name"), F.sum("qty").alias("product_qty"),
        F.sum("revenue").alias("_rev"), F.sum("discount").alias("_disc"),
    )
    groups = per_prod.groupBy(F.col("level").alias("_level"), F.col("group_name").alias("_group")).agg(
        F.max("product_qty").alias("_top"), F.sum("product_qty").alias("total_qty"),
        F.sum("_rev").alias("total_revenue"), F.sum("_disc").alias("total_discount"),
    )
    best = (
        (F.col("level") == F.col("_level")) & F.col("group_name").eqNullSafe(F.col("_group"))
        & (F.col("product_qty") == F.col("_top"))
    )
    return per_prod.join(groups, best).select(
        "level", "group_name", "prod_id", "product_name", F.col("product_qty").cast("bigint"),
        F.col("total_qty").cast("bigint"), F.col("total_revenue").cast("bigint"), F.col("total_discount").cast("bigint"),
    )


def revenue_share(lines: DataFrame) -> DataFrame:
    specs = F.array(
        F.struct(F.lit("segment_product").alias("breakdown"), F.col("segment_name").alias("key_1"),
                 F.col("product_name").alias("key_2")),
        F.struct(F.lit("category_segment").alias("breakdown"), F.col("category_name").alias("key_1"),
                 F.col("segment_name").alias("key_2")),
        F.struct(F.lit("category").alias("breakdown"), F.col("category_name").alias("key_1"),
                 F.lit(None).cast("string").alias("key_2")),
    )
    x = lines.select(_revenue().alias("_rev"), F.inline(specs))
    g = x.groupBy("breakdown", "key_1", "key_2").agg(F.sum("_rev").cast("bigint").alias("revenue"))
    total = lines.agg(F.sum(_revenue()).alias("_total"))
    return g.crossJoin(F.broadcast(total)).select(
        "breakdown", "key_1", "key_2", "revenue", pct(F.col("revenue"), F.col("_total")).alias("pct_of_total")
    )


def product_penetration(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("prod_id").agg(F.min("product_name").alias("product_name"),
                                      F.countDistinct("txn_id").alias("transactions"))
    total = lines.agg(F.countDistinct("txn_id").alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "prod_id", "product_name", "transactions", pct(F.col("transactions"), F.col("_all")).alias("penetration_pct")
    )


def product_triples(lines: DataFrame) -> DataFrame:
    """Occurrences of each three-product combination within a transaction.

    Lines are first reduced to (transaction, product, line count).  Each
    transaction's products are then put in order, and every choice of three is
    formed from them, weighted by the product of the line counts.  The
    combinations are counted in as many tasks as their number needs.
    """
    lines = stored(lines.filter(F.col("txn_id").isNotNull()).select("txn_id", "prod_id"), "basket-products")
    tasks = tasks_for(lines)
    m = lines.repartition(tasks, "txn_id").groupBy("txn_id", "prod_id").agg(F.count(F.lit(1)).alias("m"))
    item = F.struct(F.col("prod_id").alias("prod"), "m")
    baskets = stored(m.groupBy("txn_id").agg(F.sort_array(F.collect_list(item)).alias("items")), "baskets")
    n = F.size("items").cast("double")
    choices = baskets.agg(F.sum(n * (n - 1) * (n - 2) / 6)).first()[0] or 0
    later = F.slice("items", F.col("i") + 2, F.size("items"))
    pairs = baskets.select("items", F.posexplode("items").alias("i", "a")).select("a", later.alias("items"))
    pairs = pairs.select("a", "items", F.posexplode("items").alias("i", "b")).select("a", "b", later.alias("items"))
    triples = pairs.select("a", "b", F.explode("items").alias("c")).select(
        *[F.col(f"{x}.prod").alias(f"prod_{x}") for x in "abc"], (F.col("a.m") * F.col("b.m") * F.col("c.m")).alias("m")
    )
    tasks = max(tasks, int(choices) // ROWS_PER_TASK + 1)
    return triples.repartition(tasks, "prod_a", "prod_b", "prod_c").groupBy("prod_a", "prod_b", "prod_c").agg(
        F.sum("m").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("transactions")
    )
