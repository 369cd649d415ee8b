"""Alert state changes, admission with duplicate suppression, escalation, retry and ages."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferrule.operators import alerts
from ferrule.plans import alerting, storage
from ferrule.session import run_folder

OPEN = {"NEW", "ACKNOWLEDGED", "SENT", "FAILED", "ESCALATED"}
QUEUE_SCHEMA = ("alert_id long, alert_code string, alert_source string, alert_category string, "
                "source_record_key string, correlation_key string, dedupe_key string, run_date date, "
                "alert_subject string, alert_message string, severity string, priority_score int, alert_status string, "
                "escalation_level int, retry_count int, owner_name string, acknowledged_by string, "
                "acknowledged_datetime timestamp_ntz, sent_to string, sent_datetime timestamp_ntz, failure_reason string, "
                "last_retry_datetime timestamp_ntz, sla_due_datetime timestamp_ntz, created_datetime timestamp_ntz, "
                "updated_datetime timestamp_ntz")
ACTION_SCHEMA = ("action_id long, alert_id long, action_type string, action_datetime timestamp_ntz, actor string, "
                 "recipient string, failure_reason string, owner_name string")
T0 = dt.datetime(2025, 6, 1, 8, 0)


def queue_row(alert_id, status, code="DQ_FAILURE", created=T0, level=0, retries=0, key="default"):
    key = f"DQ|k{alert_id}" if key == "default" else key
    return (alert_id, code, "DQ", "FAILURE", f"k{alert_id}", "DQ|X", key, created.date(), "s", "m",
            "HIGH", 80, status, level, retries, None, None, None, None, None, None, None,
            created + dt.timedelta(hours=8), created, created)


def brute_force(status, retries, actions):
    """Plain sequential replay of one alert's actions."""
    events = []
    final = {"status": status, "retry_count": retries, "sent_to": None, "failure_reason": None, "acknowledged_by": None,
             "owner_name": None, "updated": None}
    for a in sorted(actions, key=lambda a: (a[3], a[0])):
        t = a[2].strip().upper()
        s = final["status"]
        new = s
        if t == "MARK_SENT" and s in ("NEW", "ACKNOWLEDGED", "ESCALATED"):
            new = "SENT"
            final["sent_to"] = a[5]
        elif t == "MARK_FAILED" and s in OPEN - {"FAILED"}:
            new = "FAILED"
            final["failure_reason"] = a[6]
            final["retry_count"] += 1
        elif t == "ACKNOWLEDGE" and s in OPEN - {"ACKNOWLEDGED"}:
            new = "ACKNOWLEDGED"
            final["acknowledged_by"] = a[4]
            if a[7] is not None:
                final["owner_name"] = a[7]
        elif t == "CLOSE" and s in OPEN:
            new = "CLOSED"
        if new != s:
            events.append((a[0], s, new))
            final["status"] = new
            final["updated"] = a[3]
    return final, events


def test_action_replay_matches_sequential(spark):
    rng = random.Random(7)
    statuses = ["NEW", "ACKNOWLEDGED", "SENT", "FAILED", "ESCALATED", "CLOSED"]
    types = ["MARK_SENT", "MARK_FAILED", "ACKNOWLEDGE", "CLOSE", " mark_sent", " acknowledge", "SNOOZE"]
    queue, actions, expected, expected_events = [], [], {}, set()
    aid = 0
    for alert_id in range(1, 121):
        s0, r0 = rng.choice(statuses), rng.randint(0, 2)
        queue.append(queue_row(alert_id, s0, retries=r0))
        acts = []
        for _ in range(rng.randint(0, 7)):
            aid += 1
            when = T0 + dt.timedelta(minutes=rng.randint(0, 5))
            a = (aid, alert_id, rng.choice(types), when, f"u{aid}", f"r{aid}", f"f{aid}", rng.choice([None, f"o{aid}"]))
            acts.append(a)
            if rng.random() < 0.2:
                acts.append(a)
        actions += acts
        final, ev = brute_force(s0, r0, acts)
        expected[alert_id] = final
        expected_events |= {(alert_id,) + e for e in ev}
    # Made-up action for an alert that is not queued.
    actions.append((10_000, 999, "CLOSE", T0, "x", None, None, None))
    q = spark.createDataFrame(queue, QUEUE_SCHEMA)
    a = spark.createDataFrame(actions, ACTION_SCHEMA)
    got = {r.alert_id: r for r in alerts.apply_actions(q, a).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g.alert_status == e["status"], k
        assert g.retry_count == e["retry_count"], k
        assert g.sent_to == e["sent_to"] and g.failure_reason == e["failure_reason"], k
        assert g.acknowledged_by == e["acknowledged_by"] and g.owner_name == e["owner_name"], k
        assert g.updated_datetime == (e["updated"] or T0), k
    hist = {(r.alert_id, r.action_id, r.old_status, r.new_status) for r in alerts.action_history(q, a).collect()}
    assert hist == expected_events
    assert not any(old == "CLOSED" for (_, _, old, _) in hist)


def policies(spark):
    rows = [("DQ_FAILURE", "DQ", "FAILURE", "HIGH", 80, True, True, 1440, 3, 60, 8),
            ("DQ_WARNING", "DQ", "THRESHOLD", "MEDIUM", 60, False, True, 1440, 2, 180, 24),
            ("OPEN_CRITICAL_AGEING", "PLATFORM", "SLA", "CRITICAL", 98, True, True, 60, 1, 0, 1)]
    return spark.createDataFrame(rows, "alert_code string, alert_source string, alert_category string, "
                                       "default_severity string, default_priority int, is_active boolean, "
                                       "suppress_duplicates boolean, dedupe_window_minutes int, max_retry_count int, "
                                       "escalation_minutes int, sla_hours int")


def candidate(code, key, srk, run_date=dt.date(2025, 6, 1), severity=None, priority=None, source="DQ"):
    return (code, source, "FAILURE", srk, "DQ|X", key, run_date, "s", "m", severity, priority)


def test_enqueue_suppression(spark):
    now = dt.datetime(2025, 6, 2, 0, 0)
    q = spark.createDataFrame([
        queue_row(1, "NEW", key="DQ|a", created=now - dt.timedelta(hours=3)),
        queue_row(2, "FAILED", key="DQ|b", created=now - dt.timedelta(hours=3)),
        queue_row(3, "SENT", key="DQ|c", created=now - dt.timedelta(days=3)),
        queue_row(4, "ESCALATED", key=None, created=now - dt.timedelta(hours=1)),
    ], QUEUE_SCHEMA)
    cands = spark.createDataFrame([
        candidate("DQ_FAILURE", "DQ|a", "a"),  # recent open alert with the same key
        candidate("DQ_FAILURE", "DQ|b", "b"),  # same key, but the queued one failed
        candidate("DQ_FAILURE", "DQ|c", "c"),  # same key, outside the window
        candidate("DQ_FAILURE", "", "blank"),  # blank equals the queued null key
        candidate("DQ_FAILURE", "DQ|d", "d1"), candidate("DQ_FAILURE", "DQ|d", "d2"),  # second copy in the batch
        candidate("DQ_WARNING", "DQ|w", "w"),  # inactive policy
        candidate("NO_POLICY", "x", "x"),
    ], ", ".join(f"{c} {t}" for c, t in zip(alerts.CANDIDATE_COLUMNS, ["string"] * 6 + ["date", "string", "string", "string", "int"])))
    got = alerts.enqueue(q, cands, policies(spark), alerts.ts(now)).collect()
    assert sorted(r.source_record_key for r in got) == ["b", "c", "d1"]
    r = got[0]
    assert (r.alert_status, r.escalation_level, r.retry_count, r.severity, r.priority_score) == ("NEW", 0, 0, "HIGH", 80)
    assert r.sla_due_datetime == now + dt.timedelta(hours=8)
    assert len({x.alert_id for x in got}) == 3


def test_escalation_retry_and_ages(spark):
    now = dt.datetime(2026, 1, 4)
    q = spark.createDataFrame([
        queue_row(1, "NEW", created=now - dt.timedelta(minutes=60)),
        queue_row(2, "NEW", created=now - dt.timedelta(minutes=59)),
        queue_row(3, "CLOSED", created=now - dt.timedelta(days=2)),
        queue_row(4, "SENT", created=now - dt.timedelta(days=2), level=1),
        queue_row(5, "FAILED", created=now - dt.timedelta(days=2), retries=2),
        queue_row(6, "FAILED", created=now - dt.timedelta(days=2), retries=3),
        queue_row(7, "NEW", code="UNKNOWN", created=now - dt.timedelta(days=2)),
    ], QUEUE_SCHEMA)
    pol = policies(spark)
    esc = alerts.escalations(q, pol, alerts.ts(now)).collect()
    assert sorted(r.alert_id for r in esc) == [1, 5, 6]
    assert [r.alert_id for r in alerts.retries(q, pol).collect()] == [5]
    ageing = alerts.ageing_candidate(alerts.escalations(q, pol, alerts.ts(now)), alerts.ts(now)).collect()
    assert len(ageing) == 1 and ageing[0].dedupe_key == "OPEN_CRITICAL_AGEING|2026-01-04 00:00"
    only_ageing = q.filter(F.col("alert_id") == 1).withColumn("alert_code", F.lit("OPEN_CRITICAL_AGEING"))
    assert alerts.ageing_candidate(alerts.escalations(only_ageing, pol, alerts.ts(now)), alerts.ts(now)).count() == 0
    late = spark.createDataFrame([queue_row(8, "NEW", created=dt.datetime(2026, 1, 3, 23, 59, 59))], QUEUE_SCHEMA)
    assert float(alerts.open_alerts(late, pol, alerts.ts(now)).first().age_hours) == 0.02


def test_retry_and_escalation_runs_change_the_stored_queue(spark):
    now = alerts.ts("2026-01-04 00:00:00")
    old = dt.datetime(2026, 1, 1)
    q = spark.createDataFrame([
        queue_row(1, "NEW", created=old), queue_row(2, "FAILED", created=old, retries=1),
        queue_row(3, "FAILED", created=old, retries=9), queue_row(4, "CLOSED", created=old),
    ], QUEUE_SCHEMA)
    store = run_folder(spark, "test")
    assert [r.alert_id for r in alerting.run_retry(spark, store, q, policies(spark), now).collect()] == [2]
    escalated = alerting.run_escalation(spark, store, q, policies(spark), now).collect()
    assert {r.alert_id: r.old_status for r in escalated} == {1: "NEW", 2: "NEW", 3: "FAILED"}
    state = Counter((r.alert_code, r.alert_status) for r in storage.read(spark, store, "alert_queue").collect())
    assert state == {("DQ_FAILURE", "ESCALATED"): 3, ("DQ_FAILURE", "CLOSED"): 1, ("OPEN_CRITICAL_AGEING", "NEW"): 1}
    events = Counter((r.event_type, r.old_status) for r in storage.read(spark, store, "alert_history").collect())
    assert events == {("RETRIED", "FAILED"): 1, ("ESCALATED", None): 3, ("CREATED", None): 1}


def test_replay_equals_one_run_a_day(spark):
    """An ageing window of days must not suppress the ageing alerts of later runs."""
    pol = policies(spark).withColumn("dedupe_window_minutes", F.lit(4000))
    schema = ", ".join(f"{c} {t}" for c, t in zip(alerts.CANDIDATE_COLUMNS, ["string"] * 6 + ["date"] + ["string"] * 3 + ["int"]))
    days = [dt.date(2025, 6, d) for d in (1, 2, 2, 4)]
    cands = spark.createDataFrame(
        [candidate("DQ_FAILURE", key, f"s{i}", day) for i, (key, day) in enumerate(zip("abac", days))], schema)
    first, last = dt.date(2025, 6, 2), dt.date(2025, 6, 6)
    store, empty = run_folder(spark, "test"), spark.createDataFrame([], QUEUE_SCHEMA)
    for day in range(first.day, last.day + 1):
        offered = cands.filter(F.col("run_date") == dt.date(2025, 6, day - 1))
        now = alerts.ts(dt.datetime(2025, 6, day, 2))
        final = alerting.run_monitoring(spark, store, empty, offered, pol, now)
    by_day = Counter((r.alert_code, r.alert_status) for r in final.collect())
    replayed = alerting.replay_queue(cands, pol, F.lit(first), F.lit(last))
    assert Counter((r.alert_code, r.alert_status) for r in replayed.collect()) == by_day
    assert by_day["OPEN_CRITICAL_AGEING", "ESCALATED"] > 1


def test_failed_replacement_leaves_the_queue(spark):
    store = run_folder(spark, "test")
    storage.replace(spark.range(3), store, "alert_queue")
    with pytest.raises(Exception, match="stopped by the test"):
        storage.replace(spark.range(5).select(F.raise_error(F.lit("stopped by the test")).alias("id")), store, "alert_queue")
    assert storage.read(spark, store, "alert_queue").count() == 3
    storage.replace(storage.read(spark, store, "alert_queue").filter("id > 0"), store, "alert_queue")
    storage.append(spark.range(1), store, "alert_queue")
    assert storage.read(spark, store, "alert_queue").count() == 3
