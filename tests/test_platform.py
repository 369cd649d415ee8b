"""Whole runs of the platform: what a night leaves, also after a stop, and what corrected files settle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrule.operators import ingest, quality as rules
from ferrule.plans import alerting, encounters, quality, storage
from ferrule.session import run_folder
from ferrule.sources.tables import read_table

NOW = "2026-01-04 00:00:00"


@pytest.fixture(scope="module")
def inputs(spark, small):
    """Feed, types, practices, attempts, queue and policies of the smallest folder."""
    return (
        encounters.feed(spark, small), encounters.encounter_types(spark, small), encounters.practices(spark, small),
        read_table(spark, small, "load_attempts"), alerting.queue(spark, small), alerting.policies(spark, small),
    )


def test_days_checked_one_by_one_equal_a_full_check(spark, inputs):
    feed, types, prac = inputs[:3]
    table = run_folder(spark, "lines")
    storage.overwrite(ingest.conform(feed, types), table, "valid")
    valid = storage.read(spark, table, "valid")
    enc = ingest.fold_files(valid)
    full = quality.run_checks(valid, enc, types, prac, run_folder(spark, "full"))["dq_result"]
    last = [r[0] for r in enc.select("encounter_date").distinct().orderBy(F.desc("encounter_date")).limit(2).collect()]
    store = run_folder(spark, "daily")
    for run, days in (("past", F.col("encounter_date") < last[1]), *((str(d), F.col("encounter_date") == d) for d in last[::-1])):
        quality.run_checks(valid.filter(days), enc.filter(days), types, prac, store, run)
    daily = storage.read(spark, store, "dq_result").select(full.columns)
    assert full.exceptAll(daily).count() == daily.exceptAll(full).count() == 0
