"""Parquet table helpers for jobs: append, replace whole, or replace touched partitions.

Tables live under a store folder given by the caller (on a cluster, a folder
under the shared ``spark.checkpoint.dir``).  Writes go through Spark's file
committers, so a lost executor retries its tasks without leaving partial
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Folders of a table that is replaced as a whole; the older one is written next.
SLOTS = ("slot-a", "slot-b")


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def _complete_slot(spark: SparkSession, path: str) -> str | None:
    """The slot whose write was completed last."""
    done = []
    for slot in SLOTS:
        fs, marker = _hadoop_path(spark, f"{path}/{slot}/_SUCCESS")
        if fs.exists(marker):
            done.append((fs.getFileStatus(marker).getModificationTime(), slot))
    return max(done)[1] if done else None


def current(spark: SparkSession, path: str) -> str | None:
    """The folder with a table's rows: its last complete slot, or ``path`` if it was never replaced."""
    slot = _complete_slot(spark, path)
    if slot is not None:
        return f"{path}/{slot}"
    return path if exists(spark, path) and not any(exists(spark, f"{path}/{slot}") for slot in SLOTS) else None


def read(spark: SparkSession, store: str, name: str, schema: str | None = None) -> DataFrame | None:
    """The stored table, or an empty frame of ``schema`` (None without a schema) if absent."""
    path = current(spark, table_path(store, name))
    if path is not None:
        return spark.read.parquet(path)
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def append(df: DataFrame, store: str, name: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    path = table_path(store, name)
    w.parquet(current(df.sparkSession, path) or path)


def replace(df: DataFrame, store: str, name: str) -> None:
    """Replace the whole table by new rows, which may be computed from the ones before.

    Readers get the new rows once all are written, so a failed write leaves the
    table as it was.  The rows before stay until the next replacement.
    """
    path = table_path(store, name)
    last = _complete_slot(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{SLOTS[last == SLOTS[0]]}")


def overwrite(df: DataFrame, store: str, name: str) -> None:
    """Store a job's intermediate table; nothing is left of an earlier one, even if the write fails."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table_path(store, name))


def complete(spark: SparkSession, store: str, name: str) -> bool:
    """Whether a table that ``overwrite`` writes is there as a whole."""
    return exists(spark, f"{table_path(store, name)}/_SUCCESS")


def record(df: DataFrame, store: str, name: str, run: str) -> DataFrame:
    """Add a run's rows to a table; if the run is repeated, they replace those it added before.  Returns the run's rows."""
    path = f"{table_path(store, name)}/run=run-{run}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_record(spark: SparkSession, store: str, name: str, run: str) -> DataFrame | None:
    """The rows that ``record`` has added for a run (None if it has added none)."""
    path = f"{table_path(store, name)}/run=run-{run}"
    return spark.read.parquet(path) if exists(spark, f"{path}/_SUCCESS") else None


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each output partition together, in as many tasks as their volume needs."""
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, store: str, name: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (an upsert keyed by the partition columns)."""
    (
        clustered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_path(store, name))
    )
