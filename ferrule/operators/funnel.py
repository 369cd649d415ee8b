"""Web funnel and campaign analysis over a deduplicated clickstream.

An event is a distinct (visit_id, sequence_number) pair; redelivered copies
count once.  Event types: 1 page view, 2 cart add, 3 purchase, 4 ad
impression, 5 ad click.  The few campaigns are broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.numeric import half_up, int_div, pct
from ferrule.session import stored

# Event type numbers and their names.
EVENT_NAMES = [(1, "Page View"), (2, "Add to Cart"), (3, "Purchase"), (4, "Ad Impression"), (5, "Ad Click")]

# Marketing campaigns: name, start, end (each from 00:00:00 to 00:00:00).
CAMPAIGNS = [
    ("Spring Garden Week", "2025-03-10", "2025-03-24"),
    ("Summer Outdoor Sale", "2025-06-16", "2025-07-14"),
    ("Winter Gift Drive", "2025-11-24", "2025-12-24"),
]


def campaign_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CAMPAIGNS, "campaign_name string, start string, end string").select(
        "campaign_name",
        F.to_timestamp_ntz("start").alias("start_date"),
        F.to_timestamp_ntz("end").alias("end_date"),
    )


def with_campaign(rows: DataFrame, campaigns: DataFrame, time: str) -> DataFrame:
    """Add the campaign that runs at a time, the first to start if several do; works on streams as well."""
    period = F.struct("start_date", "end_date", "campaign_name")
    periods = campaigns.agg(F.array_sort(F.collect_list(period)).alias("_campaigns"))
    at = F.col(time)
    running = F.filter("_campaigns", lambda c: (at > c["start_date"]) & (at < c["end_date"]))
    joined = rows.crossJoin(F.broadcast(periods))  # one row
    return joined.withColumn("campaign_name", F.get(running, F.lit(0))["campaign_name"]).drop("_campaigns")


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["visit_id", "sequence_number"])


def user_counts(users: DataFrame) -> DataFrame:
    g = users.agg(F.countDistinct("user_id").alias("users"), F.countDistinct("cookie_id").alias("cookies"))
    return g.select("users", "cookies", int_div(F.col("cookies"), F.col("users")).cast("bigint").alias("cookies_per_user"))


def monthly_visits(events: DataFrame) -> DataFrame:
    return events.groupBy(F.month("event_time").alias("month_number")).agg(
        F.countDistinct("visit_id").alias("visits")
    )


def event_counts(events: DataFrame) -> DataFrame:
    names = F.create_map(*[x for k, v in EVENT_NAMES for x in (F.lit(k), F.lit(v))])
    g = distinct_events(events).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return g.select("event_type", names[F.col("event_type")].alias("event_name"), "events")


def _visit_flags(events: DataFrame) -> DataFrame:
    return events.groupBy("visit_id").agg(F.max(F.col("event_type") == 3).alias("purchased"))


def purchase_rate(events: DataFrame) -> DataFrame:
    v = _visit_flags(events)
    g = v.agg(F.count(F.lit(1)).alias("visits"), F.count_if("purchased").alias("purchase_visits"))
    return g.withColumn("purchase_rate", pct(F.col("purchase_visits"), F.col("visits"), 2, 10))


def checkout_abandonment(events: DataFrame, pages: DataFrame) -> DataFrame:
    checkout = pages.filter(F.col("page_name") == "Checkout").select(F.col("page_id").alias("_cp"))
    e = events.join(checkout, events["page_id"] == checkout["_cp"], "left")
    v = e.groupBy("visit_id").agg(
        F.max(F.col("_cp").isNotNull() & (F.col("event_type") != 3)).alias("_checkout"),
        F.max(F.col("event_type") == 3).alias("_purchase"),
    )
    g = v.agg(F.count_if("_checkout").alias("checkout_visits"), F.count_if("_purchase").alias("purchase_visits"))
    ab = F.lit(1) - F.try_divide(F.col("purchase_visits").cast("decimal(20,0)"), F.col("checkout_visits").cast("decimal(20,0)"))
    return g.withColumn("abandonment", half_up(ab, 4, 10))


def top_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """The k pages with most events, ties by page id; a top-k report."""
    g = distinct_events(events).groupBy("page_id").agg(F.count(F.lit(1)).alias("events"))
    r = g.withColumn("page_rank", F.row_number().over(Window.orderBy(F.col("events").desc(), "page_id")).cast("int"))
    r = r.filter(F.col("page_rank") <= k)
    return r.join(pages.select("page_id", "page_name"), "page_id", "left").select(
        "page_rank", "page_id", "page_name", "events"
    )


def _real_category(c):
    return c.isNotNull() & (F.lower(c) != "null")


def category_engagement(events: DataFrame, pages: DataFrame) -> DataFrame:
    e = distinct_events(events).join(pages.select("page_id", "product_category"), "page_id")
    e = e.filter(_real_category(F.col("product_category")))
    return e.groupBy("product_category").agg(
        F.count_if(F.col("event_type") == 1).alias("page_views"), F.count_if(F.col("event_type") == 2).alias("cart_adds")
    )


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product: views, cart adds, and (visit, product) pairs with one cart add, abandoned or purchased."""
    ev = distinct_events(events)
    prod = pages.filter(F.col("product_id").isNotNull()).select("page_id", "product_id")
    e = ev.join(prod, "page_id")
    pairs = e.groupBy("visit_id", "product_id").agg(
        F.count_if(F.col("event_type") == 1).alias("_views"), F.count_if(F.col("event_type") == 2).alias("_adds")
    )
    pairs = pairs.join(_visit_flags(ev), "visit_id", "left")
    one = F.col("_adds") == 1
    g = pairs.groupBy("product_id").agg(
        F.sum("_views").alias("views"),
        F.sum("_adds").alias("cart_adds"),
        F.count_if(one & ~F.coalesce(F.col("purchased"), F.lit(False))).alias("abandoned"),
        F.count_if(one & F.coalesce(F.col("purchased"), F.lit(False))).alias("purchased"),
    )
    names = pages.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("page_name").alias("page_name"), F.min("product_category").alias("product_category")
    )
    return g.join(names, "product_id").select(
        "product_id", "page_name", "product_category", F.col("views").cast("bigint"), F.col("cart_adds").cast("bigint"),
        "abandoned", "purchased",
    )


def category_funnel(funnel: DataFrame) -> DataFrame:
    f = funnel.filter(_real_category(F.col("product_category")))
    return f.groupBy("product_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("views", "cart_adds", "abandoned", "purchased")]
    )


def funnel_leaders(funnel: DataFrame) -> DataFrame:
    measures = ["views", "cart_adds", "purchased", "abandoned"]
    long = funnel.select(
        "product_id", "page_name",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])),
    )
    top = F.max("value").over(Window.partitionBy("measure"))
    return long.withColumn("_top", top).filter(F.col("value") == F.col("_top")).select(
        "measure", "product_id", "page_name", "value"
    )


def conversion_rates(funnel: DataFrame) -> DataFrame:
    return funnel.select(
        "product_id",
        pct(F.col("cart_adds"), F.col("views"), 2, 10).alias("view_to_cart_pct"),
        pct(F.col("purchased"), F.col("cart_adds"), 2, 10).alias("cart_to_purchase_pct"),
        pct(F.col("purchased"), F.col("views"), 2, 10).alias("view_to_purchase_pct"),
    )


def conversion_summary(rates: DataFrame) -> DataFrame:
    return rates.agg(
        F.count(F.lit(1)).alias("products"),
        half_up(F.avg("view_to_cart_pct"), 2, 10).alias("avg_view_to_cart_pct"),
        half_up(F.avg("cart_to_purchase_pct"), 2, 10).alias("avg_cart_to_purchase_pct"),
    )


def visit_summary(events: DataFrame, pages: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit: user, start, counts per event type, campaign at the start, cart products in order."""
    ev = distinct_events(events).join(pages.select("page_id", "page_name"), "page_id", "left")
    t = F.col("event_type")
    cart = F.when(t == 2, F.struct("sequence_number", "page_name"))
    v = ev.groupBy("visit_id").agg(
        F.max("cookie_id").alias("_cookie"),
        F.min("event_time").alias("visit_start"),
        *[F.count_if(t == k).alias(n) for k, n in
          [(1, "page_views"), (2, "cart_adds"), (3, "purchases"), (4, "impressions"), (5, "ad_clicks")]],
        F.array_sort(F.collect_list(cart)).alias("_cart"),
    )
    v = v.join(users.select(F.col("cookie_id").alias("_cookie"), "user_id"), "_cookie", "left")
    camp = F.broadcast(campaigns)
    vc = v.join(camp, (v["visit_start"] > camp["start_date"]) & (v["visit_start"] < camp["end_date"]), "left")
    pick = F.row_number().over(Window.partitionBy("visit_id").orderBy(F.col("start_date").asc_nulls_last()))
    vc = vc.withColumn("_pick", pick).filter("_pick = 1")
    names = F.filter(F.transform("_cart", lambda s: s["page_name"]), lambda n: n.isNotNull())
    return vc.select(
        "visit_id", "user_id", "visit_start", "page_views", "cart_adds", "purchases", "impressions", "ad_clicks",
        "campaign_name",
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("cart_products"),
    )


def campaign_share(visits: DataFrame) -> DataFrame:
    g = visits.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("visits"))
    return g.withColumn("visit_share", pct(F.col("visits"), F.sum("visits").over(Window.partitionBy()), 2, 10))


def purchased_carts(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The distinct products that each visit with a purchase had put in its cart; visits without any are left out."""
    moves = events.filter(F.col("event_type").isin(2, 3) & F.col("visit_id").isNotNull())
    products = moves.join(pages.select("page_id", "product_id"), "page_id", "left")
    carts = products.groupBy("visit_id").agg(
        F.max(F.col("event_type") == 3).alias("_bought"),
        F.collect_set(F.when(F.col("event_type") == 2, F.col("product_id").cast("bigint"))).alias("products"),
    )
    return carts.filter(F.col("_bought") & (F.size("products") > 0)).select("visit_id", "products")


def product_bundles(carts: DataFrame, least_carts: int = 3, least_share: float = 0.001) -> DataFrame:
    """Sets of products often bought together, and what to suggest to a cart that lacks one of them.

    ``carts`` has an array of distinct ``products``.  A set counts if at least
    ``least_carts`` carts and ``least_share`` of all carts hold it.  A row suggests one
    product of a set to carts that hold the others (``basis``): ``confidence`` is the
    share of those carts that hold it too, and ``lift`` compares that with all carts.

    Sets are grown from frequent products on the cluster (FP-growth); the smallest
    share bounds how many products can be frequent, whatever the number of carts.
    """
    carts = stored(carts, "carts")
    total = carts.count()
    least = max(least_carts, math.ceil(total * least_share))
    # half a cart less, so that a rounded share still means the same number of carts
    growth = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    if total < least:
        sets = carts.sparkSession.createDataFrame([], "products array<bigint>, carts bigint")
    else:
        found = growth.fit(carts).freqItemsets
        sets = stored(found.select(F.array_sort("items").alias("products"), F.col("freq").alias("carts")), "product-sets")
    rules = sets.filter(F.size("products") > 1).select("products", "carts", F.explode("products").alias("suggested"))
    rules = rules.withColumn("basis", F.array_remove("products", F.col("suggested")))
    of_basis = sets.select(F.col("products").alias("basis"), F.col("carts").alias("_basis_carts"))
    alone = sets.filter(F.size("products") == 1).select(F.col("products")[0].alias("suggested"), F.col("carts").alias("_alone"))
    confidence = F.col("carts") / F.col("_basis_carts")
    return rules.join(of_basis, "basis").join(alone, "suggested").select(
        F.array_join(F.col("basis").cast("array<string>"), ",").alias("basis"), "suggested", "carts",
        confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(total))).alias("lift"),
    )


def purchase_attribution(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each purchase with the advertisement that its user saw or clicked last, in any visit.

    Without a known user, only advertisements of the same visit count.  At equal times a
    click goes before an impression, then the greater visit id and sequence number.

    The last advertisement is looked for within the day of the purchase first; earlier
    days are reduced to their last one, so that no task needs all events of a busy user.
    """
    cookies = events.groupBy("visit_id").agg(F.max("cookie_id").alias("cookie_id"))
    owners = cookies.join(users.select("cookie_id", "user_id"), "cookie_id", "left").select("visit_id", "user_id")
    wanted = distinct_events(events.filter(F.col("event_type").isin(3, 4, 5)).drop("cookie_id")).join(owners, "visit_id", "left")
    contact = F.when(F.col("event_type") != 3, F.struct("event_time", "event_type", "visit_id", "sequence_number"))
    rows = wanted.select(
        "visit_id", "sequence_number", "user_id", "event_type", "event_time", F.to_date("event_time").alias("_day"),
        F.coalesce(F.concat(F.lit("user "), "user_id"), F.concat(F.lit("visit "), "visit_id")).alias("_who"), contact.alias("_contact"),
    )
    so_far = Window.partitionBy("_who", "_day").orderBy("event_time")  # equal times included
    bought = rows.withColumn("_same_day", F.max("_contact").over(so_far)).filter("event_type = 3")
    days = rows.groupBy("_who", "_day").agg(F.max("_contact").alias("_last"))
    before = Window.partitionBy("_who").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("_who", "_day", F.max("_last").over(before).alias("_earlier"))
    found = bought.join(earlier, ["_who", "_day"], "left").withColumn("_c", F.coalesce("_same_day", "_earlier"))
    return with_campaign(found.withColumn("contact_time", F.col("_c.event_time")), campaigns, "contact_time").select(
        "visit_id", "sequence_number", "user_id", F.col("event_time").alias("purchase_time"),
        F.when(F.col("_c.event_type") == 5, "CLICK").when(F.col("_c.event_type") == 4, "IMPRESSION").alias("contact_type"),
        F.col("_c.visit_id").alias("contact_visit_id"), "contact_time", "campaign_name",
    )
