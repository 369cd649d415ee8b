"""Alerts followed live, over two runs of the query, against a sequential replay of everything at once."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from ferrule.operators import alerts
from ferrule.session import run_folder
from ferrule.streaming import alert_lifecycle as live

START = dt.datetime(2025, 3, 1)


def plain_lifecycle(status, level, due, actions):
    """Final status, escalation time, time of the last change and number of changes."""
    escalated = changed = None
    count, steps = 0, [(at, 0, number, kind.strip().upper()) for number, at, kind in actions]
    if due is not None and level == 0:
        steps.append((due, 1, 0, "TIME IS UP"))
    for at, _, _, kind in sorted(steps):
        before = status
        if kind == "TIME IS UP" and status != "CLOSED":
            status, escalated, before = "ESCALATED", at, None
        elif kind == "MARK_SENT" and status in ("NEW", "ACKNOWLEDGED", "ESCALATED"):
            status = "SENT"
        elif kind in ("MARK_FAILED", "ACKNOWLEDGE", "CLOSE") and status != "CLOSED":
            status = {"MARK_FAILED": "FAILED", "ACKNOWLEDGE": "ACKNOWLEDGED", "CLOSE": "CLOSED"}[kind]
        if status != before:
            changed, count = at, count + 1
    return status, escalated, changed, count


def test_states_do_not_depend_on_arrival(spark):
    rng = random.Random(5)  # made-up alerts and actions
    far = dt.datetime(2999, 1, 1)
    queue = [(i, rng.choice("ABC"), rng.choice(alerts.STATUSES), int(rng.random() < 0.2), START if i % 10 else far) for i in range(60)]
    kinds = ["MARK_SENT", " mark_failed", "ACKNOWLEDGE", "CLOSE", "OTHER"]
    actions = [(n, rng.randrange(65), rng.choice(kinds), START + dt.timedelta(minutes=rng.randrange(0, 100, 10))) for n in range(250)]
    minutes = {"A": 30, "B": None}
    policies = spark.createDataFrame(list(minutes.items()), "alert_code string, escalation_minutes int")
    folder = run_folder(spark, "live")

    def run(new_alerts, new_actions):
        spark.createDataFrame(new_alerts, live.ALERT_SCHEMA).write.mode("append").parquet(f"{folder}/alerts")
        spark.createDataFrame(new_actions, live.ACTION_SCHEMA).write.mode("append").parquet(f"{folder}/actions")
        live.start_lifecycle(
            spark, f"{folder}/alerts", f"{folder}/actions", policies, f"{folder}/changes", f"{folder}/checkpoint"
        ).awaitTermination()

    arrived = [(n, alert, kind, at) for n, alert, kind, at in rng.sample(actions, len(actions))]
    run(queue[:40], arrived[:150])
    run(queue[40:] + queue[:3], arrived[100:])

    history = live.lifecycle_history(spark.read.parquet(f"{folder}/changes")).cache()
    states = live.alert_states(spark.createDataFrame(queue, live.ALERT_SCHEMA), history).collect()
    written = {r.alert_id: r["count"] for r in history.groupBy("alert_id").count().collect()}
    got = {r.alert_id: (r.alert_status, r.escalated_datetime, r.last_change, written.get(r.alert_id, 0), r.escalation_level) for r in states}
    want = {}
    for i, code, status, level, created in queue:
        wait = minutes.get(code)
        due = None if wait is None or created == far else created + dt.timedelta(minutes=wait)
        found = plain_lifecycle(status, level, due, [(n, at, kind) for n, alert, kind, at in actions if alert == i])
        want[i] = (*found, 1 if found[1] else level)
    assert got == want and any(r[1] for r in got.values())


def test_an_escalation_waits_for_its_time():
    actions = [(5, 1, "ACKNOWLEDGE")]
    assert live.replay("NEW", 9, actions, now=8) == [(5, 1, "NEW", "ACKNOWLEDGED")]
    assert live.replay("NEW", 9, actions, now=9)[1:] == [(9, live.BY_ITSELF, "ACKNOWLEDGED", "ESCALATED")]
    assert live.replay("NEW", 5, actions, now=9)[0][3] == "ACKNOWLEDGED"


class Kept:
    """Stands for the state of one group of alerts, at a time in milliseconds."""

    def __init__(self):
        self.exists, self.get, self.now, self.wait = False, None, 0, None

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.exists, self.get, self.wait = True, value, None

    def setTimeoutDuration(self, wait):
        self.wait = wait


def test_alerts_of_a_group_are_followed_together():
    columns = ["alert_id", "is_alert", "time", "number", "what"]
    arrived = pd.DataFrame([(1, True, 5000, 0, "NEW"), (2, True, 9000, 0, "SENT"), (2, False, 1000, 7, "CLOSE")], columns=columns)
    state = Kept()

    def step(now, *frames):
        state.now = now
        return [tuple(row) for found in live._follow((0,), iter(frames), state) for row in found.itertuples(index=False)]

    assert step(2, arrived) == [(2, 7, 1000, "SENT", "CLOSED", 1)] and state.wait == 4
    assert step(6) == [(1, live.BY_ITSELF, 5000, "NEW", "ESCALATED", 1)] and state.wait == 4
    assert step(10) == [] and state.wait is None
