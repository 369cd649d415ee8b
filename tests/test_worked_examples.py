"""Small hand-worked cases for demand, forecast, scenarios, trial outcomes, loyalty and subscriptions."""

from __future__ import annotations

import datetime as dt
import decimal

from ferrule.operators import  loyalty, subscriptions

ENC_SCHEMA = "encounter_date date, patient_id long, practice_id int, clinician_id int, cost decimal(12,2)"
D0 = dt.date(2025, 1, 1)


def encounters_per_day(spark, counts):
    rows = []
    for i, n in enumerate(counts):
        for j in range(n):
            rows.append((D0 + dt.timedelta(days=i), 1000 * i + j, 301, 9001, decimal.Decimal("10.00")))
    return spark.createDataFrame(rows, ENC_SCHEMA)


OUT_SCHEMA = ("outcome_id long, patient_id long, outcome_date date, outcome_score int, visit_label string, "
              "outcome_type string, is_primary boolean")
ENR_SCHEMA = ("patient_id long, trial_group string, enrollment_date date, site string, age int, sex string, "
              "baseline_severity int, disease_subtype string, withdrawn boolean")


# A made-up tea shop: customer, date, product and price.
SALES = [
    ("K", "2023-05-02", 1, "oolong", 4), ("K", "2023-05-02", 2, "scone", 3), ("K", "2023-05-09", 2, "scone", 3),
    ("K", "2023-05-20", 3, "matcha", 6), ("L", "2023-05-03", 3, "matcha", 6), ("L", "2023-05-03", 3, "matcha", 6),
    ("L", "2023-05-15", 1, "oolong", 4), ("M", "2023-05-04", 2, "scone", 3),
]


def test_loyalty_case(spark):
    sales = spark.createDataFrame([(c, dt.date.fromisoformat(d), *rest) for c, d, *rest in SALES],
                                  "customer_id string, order_date date, product_id long, product_name string, price long")
    members = spark.createDataFrame([("K", dt.date(2023, 5, 9)), ("L", dt.date(2023, 5, 10))], "customer_id string, join_date date")
    assert {r.customer_id: (r.total_spend, r.visit_days) for r in loyalty.customer_spend(sales).collect()} == {
        "K": (16, 3), "L": (16, 2), "M": (3, 1)}
    first = {(r.customer_id, r.product_name) for r in loyalty.first_day_products(sales).collect()}
    assert first == {("K", "oolong"), ("K", "scone"), ("L", "matcha"), ("M", "scone")}
    fav = {(r.customer_id, r.product_name, r.purchases) for r in loyalty.favourite_products(sales).collect()}
    assert fav == {("K", "scone", 2), ("L", "matcha", 2), ("M", "scone", 1)}
    sides = {(r.customer_id, r.side, r.product_id) for r in loyalty.join_boundary_purchases(sales, members).collect()}
    assert sides == {("K", "after", 2), ("K", "before", 1), ("K", "before", 2), ("L", "after", 1), ("L", "before", 3)}
    assert {r.customer_id: (r.items, r.spend) for r in loyalty.pre_member_spend(sales, members).collect()} == {
        "K": (2, 7), "L": (2, 12)}
    ledger = loyalty.membership_ledger(sales, members).collect()
    ranks = {c: sorted((r.ranking or 0) for r in ledger if r.customer_id == c) for c in "KLM"}
    assert ranks == {"K": [0, 0, 1, 2], "L": [0, 0, 1], "M": [1]}  # customers who never joined are ranked as well


def test_subscription_history(spark):
    rows = [(1, 0, "2020-01-01", 1), (1, 2, "2020-01-08", 2), (1, 1, "2020-02-08", 3), (1, 3, "2020-05-01", 4),
            (2, 0, "2020-01-01", 1), (2, 4, "2020-01-08", 2),
            (3, 0, "2020-12-31", 1), (3, 3, "2021-12-31", 2)]
    subs = spark.createDataFrame([(c, p, dt.date.fromisoformat(d), s) for c, p, d, s in rows],
                                 "customer_id long, plan_id int, start_date date, history_seq int")
    ch = subscriptions.churn_summary(subs).first()
    assert (ch.customers, ch.churned, ch.churn_pct, ch.churned_after_trial, ch.after_trial_pct) == (3, 1, 33, 1, 33)
    assert subscriptions.downgrades(subs, "2021-01-01").first().downgrades == 1
    mix = {r.plan_id: (r.customers, float(r.pct)) for r in subscriptions.plan_mix_as_of(subs, "2020-12-31").collect()}
    assert mix == {3: (1, 33.3), 4: (1, 33.3), 0: (1, 33.3)}
    hist = {r.bucket: (r.bucket_label, r.customers, r.avg_days) for r in
            subscriptions.days_to_annual_histogram(subs).collect()}
    assert hist == {5: ("120-150 days", 1, 121), 13: ("360+ days", 1, 365)}
