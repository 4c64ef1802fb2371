"""Operators over each key's time-ordered events: sessionization, funnels and as-of lookups.

No operator sorts a hot key's full history in one task. Its events are processed per time slot,
and cross-slot steps use one row per slot, so they scale with the time range, not event volume.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from orgpulse.functions.times import interval, time_bucket
from orgpulse.operators.ranking import with_range_id
from orgpulse.operators.repeated_keys import apply_with_skew_handling
from orgpulse.sinks.scratch import materialize

# Funnel slot length in conversion windows. Slots overlap, so 1 in N events is processed twice.
_WINDOWS_PER_FUNNEL_SLOT = 8
_AS_OF_SLOT = timedelta(hours=1)
_MAX_RANGES = 2**31


def with_session_start(
    spans: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to activity spans that run from ``first_at`` to ``last_at``.

    A span starts a session if it begins more than ``gap`` after all earlier spans have ended.
    """
    key_window = Window.partitionBy(*key).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = coalesce(col("first_at") - previous_end <= interval(gap), lit(False))
    starts = spans.withColumn("session_start", when(~same_session, col("first_at")))
    return starts.withColumn("session_start", F.max("session_start").over(key_window))


def with_slot(events: DataFrame, duration: timedelta) -> DataFrame:
    """Drop events with a null ``timestamp`` and add the time bucket index as ``slot``."""
    timestamped = events.filter(col("timestamp").isNotNull())
    return timestamped.withColumn("slot", time_bucket("timestamp", duration))


def aggregate_session_slots(
    slotted: DataFrame, key: Sequence[str], gap: timedelta, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``measures`` per key and slot, and add each slot's ``session_start``.

    Slots must be no longer than ``gap``, so that no slot spans two sessions. This lets events be
    partially aggregated before the shuffle, and sessionization run on slots instead of events.
    """
    spans = slotted.groupBy(*key, "slot").agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        *measures
    )
    return with_session_start(spans, key, gap)


def session_transitions(events: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Return one ``(event, next_event)`` row per event with a non-null name.

    ``next_event`` is null at the end of a session. Events are ordered by ``timestamp``, then
    ``uuid``. Events with a null name extend a session but are otherwise skipped. Non-skewed keys
    need one shuffle, or none if ``events`` is already partitioned by key.
    """
    timestamped = events.select(key, "timestamp", "uuid", "event").filter(
        col("timestamp").isNotNull()
    )
    by_key = partial(_transitions_by_key, key=key, gap=gap)
    return apply_with_skew_handling(
        timestamped, [key], by_key, partial(_transitions_by_slot, key=key, gap=gap)
    )


def _transitions_by_key(events: DataFrame, key: str, gap: timedelta) -> DataFrame:
    ts = col("timestamp")
    event_name = col("event")
    session = col("session")
    key_window = Window.partitionBy(key).orderBy(ts, "uuid")
    same_session = lead(session).over(key_window) == session
    return (
        events.withColumn("after_pause", ts - lag(ts).over(key_window) > interval(gap))
        .withColumn("session", count_if("after_pause").over(key_window))
        .filter(event_name.isNotNull())
        .select(
            event_name,
            when(same_session, lead(event_name).over(key_window)).alias("next_event"),
        )
    )


def _transitions_by_slot(events: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Compute transitions for hot keys, first within slots and then across slot boundaries.

    A stuck clock can put any number of events in one slot, so slots are also split by range ID.
    """
    slotted = (
        with_range_id(with_slot(events, gap), [key, "timestamp", "uuid"])
        .withColumn("slot", col("slot") * _MAX_RANGES + col("_range"))
        .repartition(key, "slot")
    )
    event_name = col("event")

    slot_window = Window.partitionBy(key, "slot").orderBy(
        event_name.isNull(), "timestamp", "uuid"
    )
    within_slots = slotted.select(
        event_name, lead(event_name).over(slot_window).alias("next_event")
    )

    named_event = when(event_name.isNotNull(), struct("timestamp", "uuid", event_name))
    boundary_events = [
        F.min(named_event)["event"].alias("opening"),
        F.max(named_event)["event"].alias("event"),
    ]
    session_window = Window.partitionBy(key, "session_start").orderBy("slot")
    across_slots = (
        aggregate_session_slots(slotted, [key], gap, boundary_events)
        .filter(event_name.isNotNull())
        .select(event_name, lead("opening").over(session_window).alias("next_event"))
    )
    return within_slots.filter(col("next_event").isNotNull()).unionByName(across_slots)


def funnel_depth(
    events: DataFrame,
    key: Sequence[str],
    steps: Sequence[str],
    conversion_window: timedelta,
    tick: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Return ``depth``, the most steps completed in one attempt, per key that entered the funnel.

    ``steps`` are distinct event names. They must occur in order, at strictly increasing times,
    within ``conversion_window`` of the first. Events are pre-aggregated into a few step segments
    per ``tick`` so that a burst cannot overload a task; the tick size does not affect the result.
    Each segment then carries forward the latest start time of an attempt that leads to it.
    Segments near the end of a slot are replicated to the next, where their attempts may continue.
    """
    step = col("step")
    started = col("started")
    tick_index = col("tick")
    tick = min(tick, conversion_window)
    window_ticks = math.ceil(conversion_window / tick)
    slot_ticks = window_ticks * _WINDOWS_PER_FUNNEL_SLOT
    slots = sequence(
        floor(tick_index / slot_ticks), floor((tick_index + window_ticks) / slot_ticks)
    )
    attempts = _funnel_segments(events, key, steps, tick).withColumn(
        "slot", explode(slots)
    )
    slot_window = Window.partitionBy(*key, "slot").orderBy(tick_index)
    preceding_ticks = slot_window.rangeBetween(Window.unboundedPreceding, -1)
    for step_number in range(2, len(steps) + 1):
        latest_start = F.max(when(step == step_number - 1, started)).over(
            preceding_ticks
        )
        attempts = attempts.withColumn(
            "started",
            when(col("first_step") == step_number, latest_start).otherwise(started),
        )
    within_window = attempts.filter(
        col("reached") - started <= interval(conversion_window)
    )
    return within_window.groupBy(*key).agg(F.max(step).alias("depth"))


def _funnel_segments(
    events: DataFrame, key: Sequence[str], steps: Sequence[str], tick: timedelta
) -> DataFrame:
    """Return the longest step segments, from ``first_step`` to ``step``, per key and tick.

    ``reached`` is the earliest time a segment is completed. For segments that begin at the first
    funnel step, ``started`` is the latest start time.
    """
    step, ts = col("step"), col("timestamp")
    step_events = (
        events.filter(col("event").isin(*steps) & ts.isNotNull())
        .withColumn("step", array_position(lit(list(steps)), col("event")))
        .select(*key, ts, step)
        .distinct()
        .withColumn("tick", time_bucket(ts, tick))
        .withColumns({"first_step": step, "started": when(step == 1, ts)})
    )
    # Sort later steps first on timestamp ties, so simultaneous steps never count as a sequence.
    tick_window = Window.partitionBy(*key, "tick").orderBy(ts, step.desc())

    def carry_forward(
        col_name: str, agg_func: Callable[[Column], Column], step_number: int
    ) -> Column:
        previous = agg_func(when(step == step_number - 1, col(col_name))).over(
            tick_window
        )
        return coalesce(when(step == step_number, previous), col_name)

    for step_number in range(2, len(steps) + 1):
        first_step = carry_forward("first_step", F.min, step_number)
        started = carry_forward("started", F.max, step_number)
        step_events = step_events.withColumns(
            {"first_step": first_step, "started": started}
        )
    return step_events.groupBy(*key, "tick", "first_step", "step").agg(
        F.max("started").alias("started"), F.min(ts).alias("reached")
    )


def with_followed_within(
    events: DataFrame,
    follow_ups: DataFrame,
    key: Sequence[str],
    max_delay: timedelta,
    output: str,
) -> DataFrame:
    """Add ``output``: whether a follow-up with the same key occurs 0 to ``max_delay`` later.

    Slots are ``max_delay`` long, so only the last follow-up in an event's slot and the first in
    the next slot matter. Each event joins at most one row, regardless of follow-up volume.
    """
    ts = col("timestamp")
    follow_up_bounds = (
        with_slot(follow_ups, max_delay)
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*key, (col("slot") - col("ahead")).alias("slot"))
        .agg(
            F.max(when(col("ahead") == 0, ts)).alias("_last_here"),
            F.min(when(col("ahead") == 1, ts)).alias("_first_next"),
        )
    )
    has_follow_up = (col("_last_here") >= ts) | (
        col("_first_next") - ts <= interval(max_delay)
    )
    return (
        with_slot(events, max_delay)
        .join(follow_up_bounds, [*key, "slot"], "left")
        .select(*events.columns, coalesce(has_follow_up, lit(False)).alias(output))
    )


def count_events_as_of(
    events: DataFrame, changes: DataFrame, key: str, never_changes: Column | None = None
) -> DataFrame:
    """Count each key's ``events`` by its latest ``change`` at or before their ``timestamp``.

    ``changes`` has the key and a ``change`` struct whose first field is ``changed_at``; the other
    fields break ties. Each output row covers events within one hour, with ``timestamp`` set to
    the earliest, and has a null change if none had occurred yet. Events are grouped by exact
    timestamp only in hours in which the key changes. Events matching ``never_changes`` are salted
    to avoid skew in the join that looks up those hours.
    """
    ts, hour_key = col("timestamp"), [key, "slot"]
    changes = with_slot(
        changes.withColumn("timestamp", col("change.changed_at")), _AS_OF_SLOT
    )
    change_hours = (
        changes.select(*hour_key).distinct().withColumn("is_changing", lit(True))
    )
    salt = (
        lit(0)
        if never_changes is None
        else when(never_changes, F.hash(ts)).otherwise(0)
    )
    # Use a generator: Spark would constant-fold a literal and drop it from the shuffle key.
    change_hours = change_hours.withColumn("salt", explode(lit([0])))
    counts = (
        with_slot(events, _AS_OF_SLOT)
        .withColumn("salt", salt)
        .join(change_hours, [*hour_key, "salt"], "left")
        .groupBy(*hour_key, when(col("is_changing"), ts).alias("instant"))
        .agg(F.min(ts).alias("timestamp"), count("*").alias("events"))
    )
    timeline = materialize(
        counts.drop("instant").unionByName(changes, allowMissingColumns=True)
    )
    changed_keys = changes.select(key).distinct()
    filled = _forward_fill_changes(timeline.join(changed_keys, key), key)
    return filled.unionByName(
        timeline.join(changed_keys, key, "anti").select(*filled.columns)
    )


def _forward_fill_changes(timeline: DataFrame, key: str) -> DataFrame:
    """Forward-fill ``change`` onto event count rows, from their own slot or else an earlier one."""
    slot_key = [key, "slot"]
    preceding_slots = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_states = (
        timeline.groupBy(*slot_key)
        .agg(F.max("change").alias("closing"))
        .select(*slot_key, F.max("closing").over(preceding_slots).alias("opening"))
    )
    slot_window = Window.partitionBy(*slot_key).orderBy("timestamp")
    return (
        timeline.withColumn("change", F.max("change").over(slot_window))
        .filter(col("events").isNotNull())
        .join(opening_states, slot_key)
        .select(
            key, "timestamp", "events", coalesce("change", "opening").alias("change")
        )
    )
