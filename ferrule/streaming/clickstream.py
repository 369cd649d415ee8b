"""Hourly clickstream counts kept current as events arrive, late or redelivered.

Each micro-batch is deduplicated on (visit_id, sequence_number), checked
against the events already stored for the dates it touches, and only new
events are appended to an event store partitioned by date.  The hourly counts
of the touched dates are then recomputed from the event store and replace
those dates in the result table.  Exactly-once follows from that: a replayed
micro-batch finds its events already stored and rewrites the same counts, and
the file source's checkpoint resumes a stopped stream where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.plans import storage

EVENT_SCHEMA = (
    "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and distinct visits per hour and event type, from deduplicated events."""
    return events.groupBy("event_hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("visit_id").alias("visits")
    )


def apply_batch(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Add one micro-batch: store its new events and refresh the counts of the dates it touches."""
    fresh = (
        batch.withColumn("event_hour", F.date_trunc("HOUR", "event_time").cast("timestamp_ntz"))
        .withColumn("event_date", F.to_date("event_time"))
        .dropDuplicates(["visit_id", "sequence_number"])
    )
    storage.overwrite(fresh, store, "_batch")
    fresh = storage.read(spark, store, "_batch")
    days = fresh.select("event_date").distinct()
    seen = storage.read(spark, store, "events")
    if seen is not None:
        known = seen.join(F.broadcast(days), "event_date", "left_semi").select("visit_id", "sequence_number")
        new = fresh.join(known, ["visit_id", "sequence_number"], "left_anti")
    else:
        new = fresh
    storage.append(storage.clustered(new, ["event_date"]), store, "events", ["event_date"])
    seen = storage.read(spark, store, "events")
    touched = seen.join(F.broadcast(days), "event_date", "left_semi")
    counts = hourly_counts(touched).withColumn("event_date", F.to_date("event_hour"))
    storage.overwrite_partitions(counts, store, "hourly_counts", ["event_date"])


def start_hourly_counts(spark: SparkSession, inbound: str, store: str, checkpoint: str,
                        files_per_trigger: int = 4, available_now: bool = True) -> StreamingQuery:
    src = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(inbound)
    writer = src.writeStream.foreachBatch(lambda df, epoch: apply_batch(spark, df, store)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    c = storage.read(spark, store, "hourly_counts")
    return c.select("event_hour", "event_type", "events", "visits")
