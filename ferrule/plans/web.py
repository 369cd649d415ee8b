"""Named web funnel and campaign queries over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.operators import funnel
from ferrule.sources.tables import read_table


def _events(spark, root):
    return read_table(spark, root, "page_events")


def _pages(spark, root):
    return read_table(spark, root, "site_pages")


def web_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.user_counts(read_table(spark, root, "web_users"))


def monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    return funnel.monthly_visits(_events(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.event_counts(_events(spark, root))


def visit_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return funnel.purchase_rate(_events(spark, root))


def checkout_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return funnel.checkout_abandonment(_events(spark, root), _pages(spark, root))


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    return funnel.top_pages(_events(spark, root), _pages(spark, root))


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    return funnel.category_engagement(_events(spark, root), _pages(spark, root))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.product_funnel(_events(spark, root), _pages(spark, root))


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.category_funnel(product_funnel(spark, root))


def funnel_leaders(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_leaders(product_funnel(spark, root))


def product_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_rates(product_funnel(spark, root))


def funnel_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_summary(product_conversion_rates(spark, root))


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return funnel.visit_summary(_events(spark, root), _pages(spark, root), read_table(spark, root, "web_users"),
                                funnel.campaign_table(spark))


def campaign_visit_share(spark: SparkSession, root: str) -> DataFrame:
    return funnel.campaign_share(visit_summary(spark, root))


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Products often bought together, and what to suggest for a cart that lacks one of them."""
    return funnel.product_bundles(funnel.purchased_carts(_events(spark, root), _pages(spark, root)))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Which advertisement each purchase follows, to show which campaigns sell."""
    return funnel.purchase_attribution(_events(spark, root), read_table(spark, root, "web_users"), funnel.campaign_table(spark))
