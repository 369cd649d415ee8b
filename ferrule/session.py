"""Session helpers: a local session for tests and the shared storage folder for jobs."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "ferrule", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="ferrule-")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor must reach it.  If the setting is missing, a local session
    gets a temporary folder, as all its tasks run on one machine; on a cluster
    that raises an error.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value and spark.sparkContext.master.split("[")[0] == "local":
        value = _local_folder()
    if not value:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder under the shared folder for one job run; writing creates it."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that later steps do not compute it again."""
    path = f"{run_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
