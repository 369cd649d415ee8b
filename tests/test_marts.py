"""The mart refresh job: every stored mart equals the mart computed directly, and a rerun stores the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrule.plans import encounters, marts, storage
from ferrule.session import run_folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_stores_every_mart(spark, small):
    enc = encounters.curated(spark, small)
    store = run_folder(spark, "marts-test")
    counts = {r.mart_name: r.row_count for r in marts.refresh_marts(spark, enc, store, parallel_jobs=3).collect()}
    assert set(counts) == set(marts.MARTS)
    snap = storage.read(spark, store, "curated_snapshot")
    for name, build in marts.MARTS.items():
        stored = storage.read(spark, f"{store}/marts", name)
        assert counts[name] == stored.count()
        assert _same(stored, build(snap)), name


def test_rerun_replaces_marts(spark, small):
    enc = encounters.curated(spark, small)
    store = run_folder(spark, "marts-rerun")
    first = marts.refresh_marts(spark, enc, store).collect()
    kept = {n: storage.read(spark, f"{store}/marts", n).collect() for n in ("daily_kpis", "patient_segments")}
    second = marts.refresh_marts(spark, enc, store, parallel_jobs=1).collect()
    assert sorted(first) == sorted(second)
    for n, rows in kept.items():
        again = storage.read(spark, f"{store}/marts", n)
        assert _same(again, spark.createDataFrame(rows, again.schema))
    assert storage.read(spark, f"{store}/marts", "daily_kpis").filter(F.col("activity_date").isNull()).count() == 0


def test_marts_count_patients_without_sending_encounters_again(spark, small, monkeypatch, capsys):
    def patients(enc):
        pairs = enc.select("encounter_date", "patient_id").distinct()
        pairs.explain()
        return pairs

    monkeypatch.setattr(marts, "MARTS", {"patients": patients})
    marts.refresh_marts(spark, encounters.curated(spark, small), run_folder(spark, "marts-by-patient")).collect()
    steps, kept, _ = capsys.readouterr().out.partition("InMemoryTableScan")
    assert kept and "HashAggregate" in steps and "Exchange" not in steps
