"""Tests for time-bucketed sequence operators, compared with loops over each key's sorted events."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from orgpulse.operators import repeated_keys, sequences
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import create_df

MAX_GAP = timedelta(minutes=30)
EVENT_SCHEMA = "timestamp timestamp_ntz, uuid int, key int, event string"


class Event(NamedTuple):
    timestamp: datetime
    uuid: int
    key: int
    event: str | None


def random_time(rng):
    """Return a timestamp near the Unix epoch, within one microsecond of a ten-minute boundary."""
    offset = timedelta(
        minutes=10 * rng.randint(-15, 15), microseconds=rng.choice([-1, 0, 0, 0, 1])
    )
    return datetime(1970, 1, 1) + offset


RNG = random.Random(2)
EVENTS_BY_KEY = {
    key: sorted(
        Event(random_time(RNG), 100 * key + n, key, RNG.choice(["a", "b", "c", None]))
        for n in range(RNG.randint(1, 35))
    )
    for key in range(80)
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [event for history in EVENTS_BY_KEY.values() for event in history] + [
        (None, -1, -1, "a")
    ]
    RNG.shuffle(rows)
    return create_df(spark, EVENT_SCHEMA, rows)


def test_transitions_span_time_buckets_but_not_sessions(events):
    expected = Counter()
    for history in EVENTS_BY_KEY.values():
        sessions = [[history[0]]]
        for previous, event in pairwise(history):
            if event.timestamp - previous.timestamp > MAX_GAP:
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            expected.update(pairwise([*(e.event for e in session if e.event), None]))

    assert (
        Counter(collect_rows(sequences.session_transitions(events, "key", MAX_GAP)))
        == expected
    )


@pytest.mark.parametrize("crowd", [0, 15])
def test_hot_key_threshold_does_not_affect_transitions(events, monkeypatch, crowd):
    expected = Counter(
        collect_rows(sequences.session_transitions(events, "key", MAX_GAP))
    )
    monkeypatch.setattr(repeated_keys, "_CROWD", crowd)
    assert (
        Counter(collect_rows(sequences.session_transitions(events, "key", MAX_GAP)))
        == expected
    )


def test_same_timestamp_burst_preserves_order_across_partitions(spark):
    rng = random.Random(6)
    names = rng.choices(["a", "b", "c", None], k=60_000)
    burst = [
        Event(datetime(2025, 6, 1), uuid, 1, name) for uuid, name in enumerate(names)
    ]
    rng.shuffle(burst)
    transitions_df = sequences.session_transitions(
        create_df(spark, EVENT_SCHEMA, burst), "key", MAX_GAP
    )
    assert Counter(collect_rows(transitions_df)) == Counter(
        pairwise([*filter(None, names), None])
    )
    assert len(transitions_df.inputFiles()) > 1


@pytest.mark.parametrize("tick", [timedelta(seconds=1), MAX_GAP * 0.4, MAX_GAP * 2])
def test_funnel_depth_is_maximum_across_attempts(events, tick):
    def compute_max_depth(history, attempt):
        next_step = "abc-"[len(attempt)]
        candidates = [event for event in history if event.event == next_step]
        if attempt:
            last_step_time = attempt[-1].timestamp
            deadline = attempt[0].timestamp + MAX_GAP
            candidates = [
                event
                for event in candidates
                if last_step_time < event.timestamp <= deadline
            ]
        return max(
            (compute_max_depth(history, [*attempt, e]) for e in candidates),
            default=len(attempt),
        )

    expected_depths = {
        key: compute_max_depth(history, []) for key, history in EVENTS_BY_KEY.items()
    }
    depths_df = sequences.funnel_depth(events, ["key"], ["a", "b", "c"], MAX_GAP, tick)
    assert set(expected_depths.values()) == {0, 1, 2, 3}
    assert collect_by_key(depths_df, "key", "depth") == {
        key: n for key, n in expected_depths.items() if n
    }


def test_funnel_depth_handles_event_bursts(spark):
    def make_burst(key, names, start_offset):
        """Generate one event per microsecond for 20 ms, cycling through the given names."""
        name = lit(list(names))[col("id") % len(names)]
        micros = col("id") + start_offset // timedelta(microseconds=1)
        timestamp = timestamp_micros(micros).cast("timestamp_ntz")
        return (
            spark.range(20_000)
            .select(lit(key), name, timestamp)
            .toDF("key", "event", "timestamp")
        )

    last_start = timedelta(microseconds=19_998)
    events_df = make_burst("in time", "ab", timedelta(0)).union(
        make_burst("late", "ab", timedelta(0))
    )
    events_df = events_df.union(make_burst("in time", "cb", last_start + MAX_GAP))
    events_df = events_df.union(make_burst("late", "bc", last_start + MAX_GAP))
    depths_df = sequences.funnel_depth(events_df, ["key"], ["a", "b", "c"], MAX_GAP)
    assert collect_by_key(depths_df, "key", "depth") == {"in time": 3, "late": 2}


def test_followed_within_bounds_are_inclusive(events):
    def is_followed(event):
        delays = [
            e.timestamp - event.timestamp
            for e in EVENTS_BY_KEY[event.key]
            if e.event == "b"
        ]
        return any(timedelta(0) <= delay <= MAX_GAP for delay in delays)

    result_df = sequences.with_followed_within(
        events.filter("event = 'a'"),
        events.filter("event = 'b'"),
        ["key"],
        MAX_GAP,
        "followed",
    )
    assert collect_by_key(result_df, "uuid", "followed") == {
        e.uuid: is_followed(e)
        for history in EVENTS_BY_KEY.values()
        for e in history
        if e.event == "a"
    }


def test_as_of_counts_use_latest_change_at_event_time(spark, events):
    rng = random.Random(4)
    change_log = [
        (random_time(rng), change_id, rng.randrange(40, 90)) for change_id in range(150)
    ]
    expected = Counter()
    for key, history in EVENTS_BY_KEY.items():
        for event in history:
            prior_changes = [
                c for c in change_log if c[2] == key and c[0] <= event.timestamp
            ]
            expected[
                key,
                event.timestamp.hour,
                max(prior_changes)[1] if prior_changes else None,
            ] += 1
    changes_df = create_df(
        spark,
        "changed_at timestamp_ntz, number int, key int",
        change_log + change_log[:20],
    )

    counts_df = sequences.count_events_as_of(
        events,
        changes_df.select("key", struct("changed_at", "number").alias("change")),
        "key",
    )

    actual = Counter()
    for key, timestamp, change_id, count in collect_rows(
        counts_df, "key", "timestamp", "change.number", "events"
    ):
        actual[key, timestamp.hour, change_id] += count
    assert actual == expected
