"""Deliveries and audience interests on a few hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ferrule.operators import audiences, commerce

ITEM_SCHEMA = (
    "item_id long, order_id long, customer_id long, product_id long, recipe string, exclusions string, extras string, "
    "order_time timestamp_ntz, runner_id long, runner_registered date, pickup_time string, distance string, cancellation string"
)
NOON, DAY = dt.datetime(2024, 3, 4, 12, 0, 50), dt.date(2024, 1, 1)
# made-up dishes: a copy, a cancelled order, an order without a run
ITEMS = [
    (1, 1, 7, 1, "1, 2, 2", "2", "3,3,", NOON, 5, DAY, "2024-03-04 12:10:10", "13.4km", ""),
    (1, 1, 7, 1, "1, 2, 2", "2", "3,3,", NOON, 5, DAY, "2024-03-04 12:10:10", "13.4km", ""),
    (2, 1, 7, 2, None, "null", "1", NOON, 5, DAY, "2024-03-04 12:10:10", "10", None),
    (3, 2, 7, 1, "1,2", None, None, NOON, 6, DAY, "null", "null", "Restaurant Cancellation"),
    (4, 3, 8, 1, "1,2", None, " ", NOON, None, None, None, None, None),
]


def test_audiences(spark):
    rows = [(i, str(1 + i % 7), "2024", "x", f" {i // 7 + 1} ", float(i), 2.0, i, 1.0) for i in range(14)]
    rows += [(90, "null", "null", "null", "1", 50.0, 0.0, 0, 1.0), (91, "1", "2024", "x", "null", 1.0, 1.0, 1, 1.0), (92, "1", "2024", "x", "9", 1.0, 1.0, 1, 1.0)]
    metrics = spark.createDataFrame(rows, (
        "record_id long, month string, year string, month_year string, interest_id string, composition double, "
        "index_value double, ranking int, percentile_ranking double"))
    seen = dt.datetime(2024, 2, 2)
    interests = spark.createDataFrame([(1, "a", None, seen, seen), (2, "b", None, seen, seen), (3, "c", None, seen, seen)], (
        "interest_id long, interest_name string, interest_summary string, created_at timestamp_ntz, last_modified timestamp_ntz"))
    history = audiences.interest_history(metrics, interests)
    assert history.count() == 15 and history.filter("before_creation").count() == 4
    top = {(r.extreme, r.position): r.max_composition for r in audiences.composition_extremes(history, 2).collect()}
    assert top == {("top", 1): 50.0, ("top", 2): 13.0, ("bottom", 1): 0.0, ("bottom", 2): 1.0}
    assert [(r.interest_id, r.mean_ranking) for r in audiences.worst_ranked(history, 1).collect()] == [(2, Decimal("10.00"))]
    sides = {r.interest_id: (r.presence, r.records, r.months, r.every_month) for r in audiences.reconciliation(metrics, interests).collect()}
    assert sides == {1: ("both", 8, 7, True), 2: ("both", 7, 7, True), 3: ("map only", 0, 0, False), 9: ("metrics only", 1, 1, False)}
    months = {r.month_start: (r.records, r.dropped_records, r.interests, r.top_mean) for r in audiences.monthly_summary(metrics, interests, 1).collect()}
    assert months[None] == (1, 0, 1, None) and months[dt.date(2024, 1, 1)] == (4, 1, 3, Decimal("3.50"))


def test_revenue_growth_of_a_null_type_and_low_rebate(spark):
    orders = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 2, 5))], "o_orderkey long, o_orderdate date")
    lines = spark.createDataFrame([(1, 1, 10.0, 0.0), (2, 1, 15.0, 0.0)], "l_orderkey long, l_partkey long, l_extendedprice double, l_discount double")
    part = spark.createDataFrame([(1, None)], "p_partkey long, p_type string")
    assert {r.change_pct for r in commerce.revenue_growth(orders, lines, part).collect()} == {None, 50.0}
    profit = spark.createDataFrame([(1, 2024, -5.0)], "account_id long, order_year int, profit double")
    (row,) = commerce.rebate_tiers(profit, profit.limit(0), commerce.rebate_tier_table(spark)).collect()
    assert (row.tier, row.rebate_amount) == (None, 0.0)
