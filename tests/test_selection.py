"""Percentiles, best sellers, product bundles and the forecast's accuracy against plain versions."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from ferrule.operators import common, funnel, retail


@pytest.mark.parametrize("per_task", [7, 100_000])
def test_percentiles_over_several_ranges(spark, monkeypatch, per_task):
    monkeypatch.setattr(common, "VALUES_PER_TASK", per_task)
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([rng.randrange(200), 7])) for _ in range(900)] + [("one", 3), ("none", None)]
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: [r[n] for n in probs] for r in common.exact_percentiles(df, ["g"], "v", list(probs.values()), list(probs)).collect()}
    groups = {g: [v for k, v in rows if k == g] for g in ("a", "b", None, "one")}
    assert got == {g: pytest.approx([float(np.percentile(v, 100 * p)) for p in probs.values()]) for g, v in groups.items()}


def test_best_sellers_keep_ties(spark):
    rows = [(1, "x", 3, 10, 1, "s", "c"), (1, "x", 1, 10, 0, "s", "c"), (2, "y", 4, 5, 0, "s", "c"), (3, "z", 1, 1, 0, None, "c")]
    lines = spark.createDataFrame(
        rows, "prod_id long, product_name string, qty int, price int, discount int, segment_name string, category_name string"
    )
    got = {tuple(r) for r in retail.hierarchy_best_sellers(lines).collect()}
    assert got == {
        ("segment", "s", 1, "x", 4, 8, 60, 1), ("segment", "s", 2, "y", 4, 8, 60, 1), ("segment", None, 3, "z", 1, 1, 1, 0),
        ("category", "c", 1, "x", 4, 9, 61, 1), ("category", "c", 2, "y", 4, 9, 61, 1),
    }


def test_bundles_equal_counting_every_subset(spark):
    rng = random.Random(2)
    carts = [set(rng.sample(range(1, 13), rng.randrange(1, 7))) for _ in range(60)]
    held = Counter(s for cart in carts for k in range(1, len(cart) + 1) for s in itertools.combinations(sorted(cart), k))
    df = spark.createDataFrame([(list(c),) for c in carts], "products array<bigint>")
    for least, share in ((3, 0.001), (3, 0.1)):
        want = {}
        for products, n in held.items():
            if len(products) > 1 and n >= max(least, share * len(carts)):
                for p in products:
                    basis = tuple(q for q in products if q != p)
                    confidence = n / held[basis]
                    want[",".join(map(str, basis)), p] = (n, pytest.approx(confidence), pytest.approx(confidence * len(carts) / held[(p,)]))
        got = {(r.basis, r.suggested): (r.carts, r.confidence, r.lift) for r in funnel.product_bundles(df, least, share).collect()}
        assert got == want and want
    assert funnel.product_bundles(df.limit(0)).count() == 0


def test_carts_of_visits_with_a_purchase(spark):
    events = [("a", 1, 2), ("a", 1, 2), ("a", 2, 2), ("a", 3, 3), ("b", 1, 2), ("c", 3, 3), ("d", 4, 2), ("d", 2, 1), ("d", 2, 3)]
    pages = spark.createDataFrame([(1, 11), (2, 12), (3, None)], "page_id int, product_id int")
    carts = funnel.purchased_carts(spark.createDataFrame(events, "visit_id string, page_id int, event_type int"), pages)
    assert {r.visit_id: sorted(r.products) for r in carts.collect()} == {"a": [11, 12]}
