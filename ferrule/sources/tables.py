"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; naming columns prunes the scan to them."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
