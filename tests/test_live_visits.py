"""Visits and cart reminders followed live, over several runs of the queries, against all events taken at once."""

from __future__ import annotations

import datetime as dt
import random

from ferrule.operators import funnel
from ferrule.session import run_folder
from ferrule.streaming import visits as live
from ferrule.streaming.clickstream import EVENT_SCHEMA

START = dt.datetime(2025, 3, 9, 12)
DAY = dt.timedelta(days=1)


def test_visits_and_reminders_do_not_depend_on_arrival(spark):
    rng = random.Random(11)  # made-up visits of a few users
    events = []
    for visit in range(80):
        cookie, begun = rng.choice(["a", "b", "c", "d", "stranger", None]), START + dt.timedelta(hours=rng.randrange(0, 240, 4))
        for number in range(1, rng.randrange(2, 7)):
            at = begun + dt.timedelta(minutes=rng.randrange(0, 240, 60))
            kind = rng.choices([1, 2, 3, 4, 5], [4, 4, 1, 1, 1])[0]
            events.append((f"v{visit}", rng.choice([cookie, cookie, None]), rng.randrange(1, 6), kind, number, at))
    later = [(f"later{n}", None, 1, 1, 1, START + n * 1000 * DAY) for n in (1, 2)]
    pages = spark.createDataFrame([(n, f"page {n}") for n in range(1, 5)], "page_id int, page_name string")
    users = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 3)], "cookie_id string, user_id long")
    campaigns, folder = funnel.campaign_table(spark), run_folder(spark, "live-visits")

    def run(arrived):
        spark.createDataFrame(arrived, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/events")
        live.start_visits(spark, f"{folder}/events", pages, users, campaigns, f"{folder}/visits", f"{folder}/visits-log",
                          late_by="400 days").awaitTermination()
        live.start_reminders(spark, f"{folder}/visits", f"{folder}/reminders", f"{folder}/reminders-log").awaitTermination()

    arrived = rng.sample(events, len(events))
    run(arrived[:150])
    run(arrived[100:])
    run(later[:1])
    run(later[1:])

    ended = spark.read.parquet(f"{folder}/visits").filter("visit_id LIKE 'v%'")
    summary = funnel.visit_summary(spark.createDataFrame(events, EVENT_SCHEMA), pages, users, campaigns)
    want = {r.visit_id: r for r in summary.collect()}
    assert {r.visit_id: r for r in ended.select(summary.columns).collect()} == want and ended.count() == len(want)

    last = {v: max(e[5] for e in events if e[0] == v) for v in want}
    bought = [(want[e[0]].user_id, e[5]) for e in events if e[3] == 3 and want[e[0]].user_id is not None]
    left = sorted(
        (v, r.user_id, last[v], last[v] + DAY, r.campaign_name, r.cart_products) for v, r in want.items()
        if r.cart_adds and not r.purchases and not any(u == r.user_id and last[v] < at <= last[v] + DAY for u, at in bought)
    )
    open_carts = sum(1 for r in want.values() if r.cart_adds and not r.purchases)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{folder}/reminders").collect()) == left
    assert 0 < len(left) < open_carts


def test_a_purchase_within_the_day_cancels_the_reminder():
    cart = ("v", 1000, None, "tea")
    assert live.due_reminders([cart], [], 1000 + live.WAIT) == ([cart], [])
    assert live.due_reminders([cart], [1000, 1001 + live.WAIT], 999 + live.WAIT) == ([], [cart])
    assert live.due_reminders([cart], [1000 + live.WAIT], 0) == ([], [])


def test_many_visits_are_few_groups_of_state(spark):
    """A call for each group costs far more than a visit, so their number must not grow with the visits."""
    folder = run_folder(spark, "live-visits")
    spark.range(3000).selectExpr(
        "concat('v', id) visit_id", "'a' cookie_id", "1 page_id", "2 event_type", "1 sequence_number",
        "timestamp_ntz'2025-03-09 12:00:00' event_time",
    ).write.parquet(f"{folder}/events")
    pages = spark.createDataFrame([(1, "tea")], "page_id int, page_name string")
    users = spark.createDataFrame([("a", 1)], "cookie_id string, user_id long")
    query = live.start_visits(spark, f"{folder}/events", pages, users, funnel.campaign_table(spark), f"{folder}/visits",
                              f"{folder}/visits-log")
    query.awaitTermination()
    held = max(operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"])
    assert 0 < held <= live.SHARES
