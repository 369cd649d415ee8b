"""Alerts followed live: actions apply as they arrive, and an open alert escalates once its time runs out.

Each alert's first state and its actions are kept as streaming state, so that a
restart loses none.  Alerts share their state in groups, as starting a Python call
for a group takes far longer than following an alert.  An action may arrive late, twice, or before its alert: the
alert's actions are then replayed in order of their own times.  Every change of
status is written once; one that a late action has undone is written again with
``counts`` -1, so that the sum over equal changes tells which ones hold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ferrule.operators.alerts import OPEN, TRANSITIONS

ALERT_SCHEMA = "alert_id bigint, alert_code string, alert_status string, escalation_level int, created_datetime timestamp_ntz"
ACTION_SCHEMA = "action_id bigint, alert_id bigint, action_type string, action_datetime timestamp_ntz"
CHANGE_SCHEMA = "alert_id bigint, action_id bigint, changed_at bigint, old_status string, new_status string, counts int"
#: The alerts of a group that have arrived, and all actions.  Times are microseconds; changes were last written at ``seen``.
STATE_SCHEMA = (
    "seen bigint, alerts array<bigint>, statuses array<string>, dues array<bigint>, "
    "acted_on array<bigint>, times array<bigint>, numbers array<bigint>, actions array<string>"
)
#: Groups of alerts; a checkpoint is bound to their number.
GROUPS = 8192
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
NEVER = -1
#: Stands for the missing action of an escalation.
BY_ITSELF = -1

Change = tuple[int, int, str, str]


def replay(status: str, due: int, actions: Iterable[tuple[int, int, str]], now: int) -> list[Change]:
    """The changes of an alert up to ``now``: time, action id, old and new status.

    Actions are (time, id, type).  Those stamped at ``due`` or before come before
    the escalation, which changes any alert that is then open.
    """
    changes, waits = [], due != NEVER and due <= now
    for time, number, action in [*sorted(set(actions)), (math.inf, 0, "")]:
        if waits and time > due:
            waits = False
            if status in OPEN:
                changes.append((due, BY_ITSELF, status, "ESCALATED"))
                status = "ESCALATED"
        allowed, new = TRANSITIONS.get(action, ((), status))
        if status in allowed:
            changes.append((time, number, status, new))
            status = new
    return changes


def _follow(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the new rows of a group of alerts, or the next escalation time, and write what changes."""
    seen, ids, statuses, dues, *columns = state.get if state.exists else (0, *([] for _ in range(7)))
    known = dict(zip(ids, zip(statuses, dues)))
    actions, fresh_alerts, fresh_actions = defaultdict(set), {}, defaultdict(set)
    for alert, *action in zip(*columns):
        actions[alert].add(tuple(action))
    for frame in frames:
        for alert, is_alert, *action in zip(*(frame[c].tolist() for c in ("alert_id", "is_alert", "time", "number", "what"))):
            if not is_alert:
                fresh_actions[alert].add(tuple(action))
            elif alert not in known:
                fresh_alerts.setdefault(alert, (action[2], action[0]))
    now = state.getCurrentProcessingTimeMs() * 1000
    time_is_up = [alert for alert, (_, due) in known.items() if seen < due <= now]
    rows = []
    for alert in sorted({*fresh_alerts, *fresh_actions, *time_is_up}):
        before = set(replay(*known[alert], actions[alert], seen)) if alert in known else set()
        actions[alert] |= fresh_actions.get(alert, set())
        if alert in fresh_alerts:
            known[alert] = fresh_alerts[alert]
        after = set(replay(*known[alert], actions[alert], now)) if alert in known else set()
        rows += [(alert, n, t, old, new, counts) for changes, counts in ((before - after, -1), (after - before, 1))
                 for t, n, old, new in sorted(changes)]
    kept = [(alert, *action) for alert, taken in actions.items() for action in taken]
    state.update((
        now, list(known), [status for status, _ in known.values()], [due for _, due in known.values()],
        *([row[i] for row in kept] for i in range(4)),
    ))
    waiting = [due for _, due in known.values() if due > now]
    if waiting:
        state.setTimeoutDuration((min(waiting) - now) // 1000 + 1)
    if rows:
        yield pd.DataFrame(rows, columns=["alert_id", "action_id", "changed_at", "old_status", "new_status", "counts"])


def _micros(name: str):
    return F.unix_micros(F.col(name).cast("timestamp"))


def _arrivals(alerts: DataFrame, actions: DataFrame, policies: DataFrame) -> DataFrame:
    """Alerts, with the time when they escalate, and actions, as rows of one shape."""
    minutes = F.broadcast(policies.select("alert_code", "escalation_minutes"))  # one row for each kind of alert
    due = _micros("created_datetime") + F.col("escalation_minutes").cast("bigint") * 60_000_000
    fresh = F.when(F.col("escalation_level") == 0, due)
    rows = alerts.join(minutes, "alert_code", "left").select(
        "alert_id", F.lit(True).alias("is_alert"), F.coalesce(fresh, F.lit(NEVER)).alias("time"), F.lit(0).cast("bigint").alias("number"),
        F.col("alert_status").alias("what"),
    )
    return rows.unionByName(actions.select(
        "alert_id", F.lit(False).alias("is_alert"), _micros("action_datetime").alias("time"), F.col("action_id").alias("number"),
        F.upper(F.trim("action_type")).alias("what"),
    )).dropna()


def start_lifecycle(spark: SparkSession, alerts: str, actions: str, policies: DataFrame, changes: str, checkpoint: str,
                    files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Follow the alerts and actions whose files arrive in two folders; their changes of status go to folder ``changes``.

    With ``available_now`` the query ends once it has taken in all files that are there.
    Without, it runs on and also escalates alerts while nothing arrives.
    """
    def arriving(folder: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    rows = _arrivals(arriving(alerts, ALERT_SCHEMA), arriving(actions, ACTION_SCHEMA), policies)
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("alert_id"), F.lit(GROUPS))).groupBy("group")
    found = grouped.applyInPandasWithState(
        _follow, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    writer = found.writeStream.outputMode("append").format("parquet").option("path", changes).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="10 seconds").start()
    # a query with timers otherwise starts one empty batch after another
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(EMPTY_BATCHES, before)


def lifecycle_history(changes: DataFrame) -> DataFrame:
    """One row for each change of status that holds; an escalation has no ``action_id``."""
    held = changes.groupBy("alert_id", "action_id", "changed_at", "old_status", "new_status").agg(F.sum("counts").alias("counts"))
    return held.filter("counts > 0").select(
        "alert_id", F.nullif("action_id", F.lit(BY_ITSELF)).alias("action_id"),
        F.timestamp_micros("changed_at").cast("timestamp_ntz").alias("changed_at"), "old_status", "new_status",
    )


def alert_states(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Every alert with its latest status, and when it escalated and last changed."""
    by_itself = F.col("action_id").isNull()
    order = F.struct("changed_at", by_itself, "action_id")
    last = history.groupBy("alert_id").agg(
        F.max_by("new_status", order).alias("_status"), F.max("changed_at").alias("last_change"),
        F.max(F.when(by_itself, F.col("changed_at"))).alias("escalated_datetime"),
    )
    return alerts.join(last, "alert_id", "left").select(
        "alert_id", F.coalesce("_status", "alert_status").alias("alert_status"),
        F.when(F.col("escalated_datetime").isNotNull(), 1).otherwise(F.col("escalation_level")).alias("escalation_level"),
        "escalated_datetime", "last_change",
    )
