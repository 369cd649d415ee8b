"""Ranks over whole tables and interest rows without an id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferrule.operators import common, interests


def test_global_ranks_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(common, "VALUES_PER_TASK", 7)
    rows = [(i, (i * 37) % 50, None if i % 9 == 0 else i % 20) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    got = common.global_dense_ranks(df, {"a_rank": "a", "b_rank": "b"}).collect()
    assert len(got) == 200
    a, b = (sorted({r[k] for r in rows} - {None}, reverse=True) for k in (1, 2))
    for r in got:
        assert r.a_rank == a.index(r.a) + 1
        assert r.b_rank == (None if r.b is None else b.index(r.b) + 1)


def test_rows_without_an_interest_count_as_one(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 8)]
    rows = [(m, i, float(n if i is None else 50)) for n, m in enumerate(months) for i in (None, 1)] + [(months[0], 2, 1.0)]
    metrics = spark.createDataFrame(rows, "month_start date, interest_id long, percentile_ranking double")
    pruned = interests.stable_interest_pruning(metrics).collect()
    assert [(r.month_start, r.kept_rows, r.removed_rows, r.stable_interests) for r in pruned] == [(months[0], 2, 1, 2)]
    widest = interests.interest_volatility(metrics, k=1).collect()
    assert {(r.interest_id, r.extreme, r.month_start) for r in widest} == {(None, "min", months[0]), (None, "max", months[-1])}


def test_different_values_are_counted_without_copies_of_all_figures(spark, capsys):
    rows = [(1, 10, "a", 2.0), (1, 10, "b", 3.0), (1, None, "b", None), (None, 11, None, 1.0), (None, 12, None, 1.0), (2, None, None, None)]
    df = spark.createDataFrame(rows, "k int, a int, b string, cost double")
    figures = [F.count(F.lit(1)).alias("n"), F.sum("cost").alias("total")]
    got = common.grouped(df, ["k"], figures, {"a": "as", "b": "bs"})
    assert {tuple(r) for r in got.collect()} == {(1, 3, 5.0, 1, 2), (None, 2, 2.0, 2, 0), (2, 1, None, 0, 0)}
    capsys.readouterr()
    got.explain()
    assert "Expand" not in capsys.readouterr().out
