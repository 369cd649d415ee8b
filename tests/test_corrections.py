"""Corrected files sent again: what they replace, what they leave, and which days change."""

from __future__ import annotations

import datetime as dt
import decimal

from ferrule.operators import ingest
from test_ingest import SIX, feed, types


def test_corrections_replace_values_and_keep_other_rows(spark):
    before = ingest.curate(feed(spark, SIX), types(spark))
    first = before.orderBy("encounter_id").first()
    line = next(r for r in SIX if str(r[2]).strip() == str(first.encounter_id))
    # made-up deliveries: one known encounter with another cost, one new encounter
    again = [line[:9] + ("77.00", line[10]), (line[0], 90, "987654", *line[3:9], "5.00", line[10])]
    batch = ingest.fold_files(ingest.conform(feed(spark, again), types(spark)))
    after = ingest.apply_corrections(before, batch)
    rows = {r.encounter_id: r for r in after.collect()}
    assert after.columns == ingest.CURATED_COLUMNS and len(rows) == before.count() + 1
    assert rows[first.encounter_id].cost == decimal.Decimal("77.00")
    assert rows[first.encounter_id].created_datetime == first.created_datetime
    assert ingest.apply_corrections(after, batch).exceptAll(after).count() == 0
    days = ingest.correction_impact(before, after).collect()
    assert sum(r.added_encounters for r in days) == 1 and sum(r.changed_encounters for r in days) == 1
    assert sum(r.cost_after - r.cost_before for r in days) == decimal.Decimal("82.00") - first.cost
    assert ingest.correction_impact(after, after).count() == 0
    assert all(isinstance(r.encounter_date, dt.date) for r in days)
