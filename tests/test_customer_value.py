"""Cohorts, bills and advertisements that lead to purchases, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ferrule.operators import commerce, funnel, subscriptions
from ferrule.plans import billing
from ferrule.session import run_folder
from ferrule.streaming.clickstream import EVENT_SCHEMA


def test_cohorts_add_up_their_orders(spark):
    rng = random.Random(2)  # made-up orders
    orders = [(rng.choice([*range(12), None]), dt.datetime(2024, 11, 5) + dt.timedelta(days=rng.randrange(200)), rng.choice([None, 2.5, 10.0]))
              for _ in range(60)] + [(3, None, 5.0)]
    months = defaultdict(lambda: defaultdict(float))
    for customer, day, price in orders:
        if customer is not None and day:
            months[customer][day.year * 12 + day.month - 1] += price or 0
    cohorts = defaultdict(lambda: defaultdict(list))
    for spent in months.values():
        for month, money in spent.items():
            cohorts[min(spent)][month - min(spent)].append(money)
    want = {}
    for first, later in cohorts.items():
        for since in later:
            so_far = sum(sum(later[s]) for s in later if s <= since)
            want[dt.date(first // 12, first % 12 + 1, 1), since] = (len(later[0]), len(later[since]), sum(later[since]), so_far / len(later[0]))
    found = commerce.cohort_value(spark.createDataFrame(orders, "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double"))
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == want


PLANS = [  # customer, plan, start, place in the history
    (1, 0, "2024-01-24", 1), (1, 1, "2024-04-30", 2), (1, 4, "2024-07-15", 3),
    (2, 0, "2024-01-01", 1), (2, 3, "2024-01-08", 2),
    (3, 3, "2024-02-29", 1), (3, 2, "2024-02-29", 2), (3, 1, "2024-03-29", 3), (3, 4, "2024-04-28", 4),
    (4, 0, "2025-01-28", 1),
]


def test_bills_follow_the_plans_and_are_stored_once(spark):
    subs = spark.createDataFrame([(c, p, dt.date.fromisoformat(d), n) for c, p, d, n in PLANS],
                                 "customer_id long, plan_id int, start_date date, history_seq int")
    store = run_folder(spark, "billing-test")
    for through in ("2024-03-30", "2024-03-30", "2025-01-31", "2025-01-31"):
        billing.bill(subs, store, through)
    got = defaultdict(list)
    for r in billing.payments(spark, store).orderBy("customer_id", "payment_number").collect():
        got[r.customer_id].append((str(r.payment_date), r.plan_id, r.amount))
        assert r.payment_number == len(got[r.customer_id])
    pro, basic, annual = Decimal("19.90"), Decimal("9.90"), Decimal("199.00")
    assert got == {
        1: [("2024-01-31", 2, pro), ("2024-02-29", 2, pro), ("2024-03-31", 2, pro),
            ("2024-04-30", 1, basic), ("2024-05-30", 1, basic), ("2024-06-30", 1, basic)],
        2: [("2024-01-08", 3, annual), ("2025-01-08", 3, annual)],
        3: [("2024-02-29", 2, pro), ("2024-03-29", 1, basic)],
    }
    first = subscriptions.charges(subs, "2024-01-31").filter("customer_id = 1").collect()
    assert [str(r.payment_date) for r in first] == ["2024-01-31"]


def test_a_purchase_follows_the_last_advertisement_of_its_user(spark):
    rng = random.Random(8)  # made-up visits
    begin, events = dt.datetime(2025, 3, 8), []
    for visit in range(60):
        cookie = rng.choice(["a", "b", "c", "stranger", None])
        for number in range(1, 7):
            at = begin + dt.timedelta(hours=rng.randrange(0, 120, 6))
            events.append((f"v{visit}", rng.choice([cookie, None]), 1, rng.choice([1, 3, 4, 5]), number, at))
    users = {"a": 1, "b": 1, "c": 2}
    owner = {}
    for visit, cookie, *_ in events:
        owner[visit] = users.get(cookie) or owner.get(visit)
    want = {}
    for visit, _, _, kind, number, at in events:
        if kind == 3:
            seen = [(e[5], e[3], e[0], e[4]) for e in events if e[3] in (4, 5) and e[5] <= at
                    and (e[0] == visit if owner[visit] is None else owner[e[0]] == owner[visit])]
            time, what, where, _ = max(seen, default=(None, None, None, None))
            running = "Spring Garden Week" if time and time > dt.datetime(2025, 3, 10) else None
            want[visit, number] = (owner[visit], at, {4: "IMPRESSION", 5: "CLICK", None: None}[what], where, time, running)
    got = funnel.purchase_attribution(
        spark.createDataFrame(events + events[:50], EVENT_SCHEMA), spark.createDataFrame(list(users.items()), "cookie_id string, user_id long"),
        funnel.campaign_table(spark),
    ).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
