"""Web visits followed live: a summary of each visit once it is over, and reminders of products left in the cart.

The first query keeps the events of open visits as streaming state.  A visit is
over when the watermark has passed its latest event by a quiet time; it is then
written once, as one row.  The second query reads those rows and keeps, for each
user, carts left without a purchase until their day of waiting is over.  A
purchase of the same user in that time, in any visit, cancels the reminder.

Visits and users are dealt to a fixed number of shares by a hash, and each share is one group
of streaming state: a call of the state function has a cost of its own, which with a group for
each visit is far above that of the visit.

Events may come in any order and more than once, as long as they are not later
than ``late_by`` allows; choose it as long as sources can lag.  State and files
written are covered by each query's checkpoint, so a restart neither forgets a
visit nor reminds twice.  Time moves on with the events that arrive.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ferrule.operators.funnel import with_campaign
from ferrule.streaming.clickstream import EVENT_SCHEMA

#: Counts of event types 1 to 5, in that order.
COUNTS = ("page_views", "cart_adds", "purchases", "impressions", "ad_clicks")
CART_ADD, PURCHASE = 2, 3
MINUTE = 60_000_000
WAIT = 24 * 60 * MINUTE

#: Groups of state.  A query that goes on from a checkpoint must keep their number.
SHARES = 512

# Times within state are microseconds.
HELD = "held binary"
CLOSED_VISIT = (
    "visit_id string, cookie_id string, visit_start bigint, last_event bigint, "
    + ", ".join(f"{name} bigint" for name in COUNTS) + ", cart_products string, purchase_times array<bigint>"
)
VISIT_SCHEMA = (
    "visit_id string, user_id bigint, visit_start timestamp_ntz, last_event timestamp, "
    + ", ".join(f"{name} bigint" for name in COUNTS) + ", campaign_name string, cart_products string, purchase_times array<bigint>"
)
REMINDER_SCHEMA = (
    "visit_id string, user_id bigint, abandoned_at timestamp_ntz, remind_at timestamp_ntz, campaign_name string, cart_products string"
)
REMINDER = "visit_id string, user_id string, abandoned_at bigint, campaign_name string, cart_products string"


def _share(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARES)).alias("share")


def _held(state: GroupState) -> dict[str, list]:
    """What a share holds by visit or user."""
    return json.loads(zlib.decompress(state.get[0])) if state.exists else {}


def _hold(state: GroupState, held: dict[str, list], next_due: int | None) -> None:
    """Keep what a share still holds, and have it called again once the watermark has passed ``next_due``."""
    if held:
        state.update((zlib.compress(json.dumps(held).encode(), 1),))
        state.setTimeoutTimestamp(_passed_at(next_due))
    elif state.exists:
        state.remove()


def _passed_at(due: int) -> int:
    """The watermark, in milliseconds, that has passed a time."""
    return due // 1000 + 1


def _rows(frames: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[c].tolist() for c in columns))


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _summary(visit: str, cookie: str | None, events: list[tuple[int, int, int, str | None]]) -> tuple:
    """A visit's row from its events (number, type, time, page name) in order of their numbers."""
    types = [kind for _, kind, _, _ in events]
    times = [time for _, _, time, _ in events]
    cart = [page for _, kind, _, page in events if kind == CART_ADD and page is not None]
    bought = sorted(time for _, kind, time, _ in events if kind == PURCHASE)
    counts = (types.count(kind) for kind in range(1, len(COUNTS) + 1))
    return visit, cookie, min(times), max(times), *counts, ", ".join(cart) if cart else None, bought


def visit_follower(quiet: int):
    """The state function that gathers the events of visits until none has come for ``quiet`` microseconds."""
    def follow(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits, touched = _held(state), set()  # of each visit: cookie, latest time, events
        for visit, number, kind, time, page, sent in _rows(frames, "visit_id", "number", "type", "time", "page_name", "cookie_id"):
            held = visits.setdefault(visit, [None, time, []])
            held[0] = max(filter(None, (held[0], sent)), default=None)
            held[2].append((number, kind, time, page))
            touched.add(visit)
        for visit in touched:
            first = {event[0]: event for event in reversed(visits[visit][2])}  # of repeated events the first counts
            events = [first[number] for number in sorted(first)]
            visits[visit][1:] = max(time for _, _, time, _ in events), events
        now = state.getCurrentWatermarkMs()
        over = [visit for visit, (_, last, _) in visits.items() if now >= _passed_at(last + quiet)]
        ended = [(visit, *visits.pop(visit)) for visit in over]
        _hold(state, visits, min((last + quiet for _, last, _ in visits.values()), default=None))
        if ended:
            yield _frame([_summary(visit, cookie, events) for visit, cookie, _, events in ended], CLOSED_VISIT)
    return follow


def due_reminders(carts: list[tuple], purchases: list[int], now: int) -> tuple[list[tuple], list[tuple]]:
    """Split carts (visit, time left, ...) into those to remind of and those that still wait; bought ones are in neither."""
    kept = [c for c in carts if not any(c[1] < bought <= c[1] + WAIT for bought in purchases)]
    return [c for c in kept if c[1] + WAIT <= now], [c for c in kept if c[1] + WAIT > now]


def _follow_users(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep users' abandoned carts until they are bought or the reminder is due."""
    users = _held(state)  # of each user, or visit without one: user, carts, times of purchases
    for user, visit, left, adds, campaign, cart, bought in _rows(
        frames, "user_id", "visit_id", "left_at", "cart_adds", "campaign_name", "cart_products", "purchase_times"
    ):
        _, carts, purchases = users.setdefault(f"visit {visit}" if user is None else user, [user, [], []])
        purchases.extend(int(time) for time in bought)
        if adds and not len(bought):
            carts.append((visit, left, campaign, cart))
    now, reminders, waiting, dues = max(0, state.getCurrentWatermarkMs()) * 1000, [], {}, []
    for name, (user, carts, purchases) in users.items():
        due, carts = due_reminders(carts, purchases, now)
        reminders += [(visit, user, *rest) for visit, *rest in due]
        # a visit that is still to come ended after the watermark, so only later purchases can matter to it
        purchases = sorted({time for time in purchases if time > now})
        if carts or purchases:
            waiting[name] = [user, carts, purchases]
            dues.append(min([left + WAIT for _, left, _, _ in carts] + purchases[-1:]))
    _hold(state, waiting, min(dues, default=None))
    if reminders:
        yield _frame(reminders, REMINDER)


def _time(name: str, kind: str = "timestamp_ntz"):
    return F.timestamp_micros(F.col(name)).cast(kind).alias(name)


def _write(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_visits(spark: SparkSession, inbound: str, pages: DataFrame, users: DataFrame, campaigns: DataFrame, visits: str,
                 checkpoint: str, late_by: str = "2 hours", quiet_minutes: int = 60, files_per_trigger: int = 16,
                 available_now: bool = True) -> StreamingQuery:
    """Write a row to folder ``visits`` for each visit that is over, from event files that arrive in ``inbound``.

    A visit's campaign is the first to start of those that run at its start.
    """
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(inbound)
    events = events.dropna(subset=["visit_id", "sequence_number", "event_type", "event_time"])
    events = events.withColumn("event_time", F.col("event_time").cast("timestamp")).withWatermark("event_time", late_by)
    named = events.join(pages.select("page_id", "page_name"), "page_id", "left").select(
        _share(F.col("visit_id")), "visit_id", "cookie_id", F.col("sequence_number").alias("number"), F.col("event_type").alias("type"),
        F.unix_micros("event_time").alias("time"), "page_name", "event_time",
    )
    closed = named.groupBy("share").applyInPandasWithState(
        visit_follower(quiet_minutes * MINUTE), CLOSED_VISIT, HELD, "append", GroupStateTimeout.EventTimeTimeout
    )
    closed = closed.withColumn("visit_start", _time("visit_start"))
    rows = with_campaign(closed, campaigns, "visit_start").join(users.select("cookie_id", "user_id"), "cookie_id", "left").select(
        "visit_id", "user_id", "visit_start", _time("last_event", "timestamp"), *COUNTS, "campaign_name", "cart_products", "purchase_times",
    )
    return _write(rows, visits, checkpoint, available_now)


def start_reminders(spark: SparkSession, visits: str, reminders: str, checkpoint: str, longest_visit: str = "1 day",
                    available_now: bool = True) -> StreamingQuery:
    """Write a row to folder ``reminders`` for each visit whose cart nobody bought within a day.

    ``visits`` is the folder that ``start_visits`` writes.  A purchase counts once its visit is over, so
    reminders wait for ``longest_visit`` more.  Visits without a user are reminded of in any case.
    """
    ended = spark.readStream.schema(VISIT_SCHEMA).parquet(visits).withWatermark("last_event", longest_visit)
    user = F.col("user_id").cast("string")
    rows = ended.select(
        _share(F.coalesce(user, "visit_id")), user.alias("user_id"), "visit_id", "last_event",
        F.unix_micros("last_event").alias("left_at"), "cart_adds", "campaign_name", "cart_products", "purchase_times",
    )
    # naming the event time keeps this filter above the watermark, which all visits move on
    rows = rows.filter((F.col("cart_adds") > 0) | (F.size("purchase_times") > 0) | F.col("last_event").isNull())
    due = rows.groupBy("share").applyInPandasWithState(
        _follow_users, REMINDER, HELD, "append", GroupStateTimeout.EventTimeTimeout
    )
    return _write(due.select(
        "visit_id", F.col("user_id").cast("bigint").alias("user_id"), _time("abandoned_at"),
        F.timestamp_micros(F.col("abandoned_at") + WAIT).cast("timestamp_ntz").alias("remind_at"), "campaign_name", "cart_products",
    ), reminders, checkpoint, available_now)
