"""Retail baskets and the membership ledger: lines are read once, and the number of tasks grows with the rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferrule.operators import common, loyalty, retail

LINES = [(t, p, 1 + p % 2, 10 * p, 5) for t in range(1, 11) for p in range(1, 6)] + [(1, 1, 2, 10, 5)]  # made-up sales


@pytest.fixture
def lines(spark):
    """The lines, and how many have been computed."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(quantity):
        computed.add(1)
        return quantity

    rows = spark.createDataFrame(LINES, "txn_id long, prod_id long, qty long, price long, discount long")
    name = F.concat(F.lit("product "), "prod_id")
    rows = rows.withColumns({"seen": seen("qty"), "product_name": name, "segment_name": F.lit("s"), "category_name": name})
    return rows.filter("seen > 0").drop("seen"), computed


def test_basket_stats_read_lines_once(lines):
    rows, computed = lines
    assert tuple(retail.basket_stats(rows).first()) == (10, 5, 5)
    assert computed.value == len(LINES)


def test_best_sellers_read_lines_once(lines):
    rows, computed = lines
    best = {(r.level, r.group_name): (r.prod_id, r.product_qty, r.total_qty) for r in retail.hierarchy_best_sellers(rows).collect()}
    assert best.pop(("segment", "s")) == (1, 22, 82)
    assert best == {("category", f"product {p}"): (p, q, q) for p, q in zip(range(1, 6), (22, 10, 20, 10, 20))}
    assert computed.value == len(LINES)


def test_triples_are_counted_in_more_tasks_as_they_grow(lines, monkeypatch):
    monkeypatch.setattr(retail, "ROWS_PER_TASK", 5)
    triples = retail.product_triples(lines[0])
    found = {(r.prod_a, r.prod_b, r.prod_c): (r.occurrences, r.transactions) for r in triples.collect()}
    assert found == {(a, b, c): (11 if a == 1 else 10, 10) for a in range(1, 6) for b in range(a + 1, 6) for c in range(b + 1, 6)}
    assert triples.rdd.getNumPartitions() == 21


def test_ledger_is_ranked_in_more_tasks_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 5)
    day = dt.date(2025, 1, 1)
    sales = spark.createDataFrame(
        [(c, day + dt.timedelta(days=d), "tea", 3) for c in range(20) for d in range(5)],
        "customer_id long, order_date date, product_name string, price long",
    )
    members = spark.createDataFrame([(c, day + dt.timedelta(days=2)) for c in range(0, 20, 2)], "customer_id long, join_date date")
    ledger = loyalty.membership_ledger(sales, members)
    rows = [(r.member, r.ranking) for r in ledger.orderBy("customer_id", "order_date").collect()]
    assert rows == [("N", None), ("N", None), ("Y", 1), ("Y", 2), ("Y", 3), *[("Null", n) for n in range(1, 6)]] * 10
    assert ledger.rdd.getNumPartitions() == 21
