"""The load job when files come again, when it stopped half-way, and when there is nothing to do."""

from __future__ import annotations

import decimal

import pytest

from ferrule.operators import ingest
from ferrule.plans import storage
from test_ingest import F1, SIX, feed, types

CORRECTED = [row[:9] + ("50.00", row[10]) for row in SIX[:3]]  # no faults left, another cost; made up for the test


def counts(spark, store):
    log = storage.read(spark, store, "etl_run_log").filter("status = 'SUCCESS' and step_name = 'Upsert curated table'")
    return [(r.rows_inserted, r.rows_updated) for r in log.collect()]


def test_cost_limits(spark):
    costs = ["-0.001", "12345678901", "9999999999.99", "0"]
    rows = [(F1, i, str(i), *SIX[0][3:9], cost, SIX[0][10]) for i, cost in enumerate(costs)]
    rejected = {r.cost: r.error_reason for r in ingest.quarantine(feed(spark, rows), types(spark)).collect()}
    assert rejected == {"-0.001": "Negative cost not allowed", "12345678901": "Invalid cost"}
    assert ingest.curate(feed(spark, rows), types(spark)).count() == 2
