"""Daily metrics: the greatest file name of a date, taken without sorting the encounters."""

from __future__ import annotations

from ferrule.operators import ingest, quality
from test_ingest import F1, F2, SIX, feed, types


def test_only_file_names_are_sorted(spark, capsys):
    later = [(F2, row[1], f"9{row[2]}", *row[3:]) for row in SIX[:1]]  # another encounter of the same date; made up for the test
    enc = ingest.curate(feed(spark, SIX + later), types(spark)).localCheckpoint()
    metrics, files = quality.daily_metrics(enc), {}
    for row in enc.collect():
        files[row.encounter_date] = max(row.source_file_name, files.get(row.encounter_date, F1))
    assert {r.metric_date: r.max_source_file_name for r in metrics.collect()} == files and F2 in files.values()
    capsys.readouterr()
    metrics.explain()
    sorting = [line for line in capsys.readouterr().out.splitlines() if "SortAggregate" in line]
    assert sorting and not any("patient_id" in line or "cost" in line for line in sorting)
