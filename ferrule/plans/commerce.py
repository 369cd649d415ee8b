"""Named business queries over the order tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.operators import commerce
from ferrule.sources.tables import read_table


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    regions = commerce.customer_regions(
        read_table(spark, root, "customer"), read_table(spark, root, "nation"), read_table(spark, root, "region")
    )
    return commerce.customer_retention(read_table(spark, root, "orders"), regions)


def shipment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return commerce.shipment_lead_times(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return commerce.revenue_growth(
        read_table(spark, root, "orders"), read_table(spark, root, "lineitem"), read_table(spark, root, "part")
    )


def customer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """What customers who first ordered in the same month have spent by each later month."""
    return commerce.cohort_value(read_table(spark, root, "orders"))
