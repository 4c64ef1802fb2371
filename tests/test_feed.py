"""Tests for ingesting landed JSON Lines data. The malformed lines are synthetic."""

import json

import pytest

from orgpulse.plans.feed import event_feed_load, event_feed_to_daily_mart
from orgpulse.plans.incremental import org_daily_incremental
from orgpulse.plans.runs import daily_run
from orgpulse.sources.feed import loaded_events, parse_lines
from orgpulse.sources.schemas import SCHEMAS
from orgpulse.streaming.feed import stream_feed_load
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_results_equal,
    collect_by_key,
    collect_result,
    collect_rows,
)
from tests.support.rows import at, delivery, create_source_df, write_sources


def line(**fields):
    return json.dumps(
        {"uuid": "u", "_airbyte_extracted_at": "2025-07-01T01:00:00Z"} | fields
    )


def make_feed_rows(lines):
    return [
        {"line_id": n, "file_name": "f", "line": text} for n, text in enumerate(lines)
    ]


@pytest.fixture
def parse(spark):
    return lambda lines: parse_lines(
        create_source_df(spark, "event_feed_lines", make_feed_rows(lines))
    )


def test_numeric_literals_in_string_fields_are_preserved_verbatim(parse):
    values = [
        "1.50",
        "1e3",
        "-0",
        "12345678.5",
        "1E+400",
        "12345678901234567890.5",
        "true",
    ]
    values += ['{"a":[1.10,"2.50",-3e-2],"q\\"4":0.0}']
    lines = [
        f'{line()[:-1]}, "skipped": 1.0, "team_id": {value} }}' for value in values
    ]
    assert collect_by_key(loaded_events(parse(lines)), "line_id", "team_id") == dict(
        enumerate(values)
    )


def test_each_line_gets_first_matching_status(parse):
    valid = line()
    invalid_timestamps = [
        *["2025-02-30T00:00:00Z", "2025-07-01T24:00:00Z", "2025-07-01T00:00:60Z"],
        *[
            "2025-07-01T00:00:00",
            "2025-07-01 00:00:00Z",
            "2025-07-01T00:00:00.1234567Z",
        ],
        *[
            "2025-07-01T00:00:00+0200",
            "2025-07-01T00:00:00+02:60",
            "2025-07-01T00:00:00Z\n",
        ],
        *["", 1751328000, ["2025-07-01T00:00:00Z"]],
    ]
    lines_by_status = {
        "blank": ["", " \t\r", " "],
        "malformed": [
            *[
                valid[:-1],
                valid + valid,
                valid + " x",
                f"[{valid}]",
                f'{valid},"more":1',
                f"{valid}]",
            ],
            *[
                f"{valid}}}",
                valid.replace('"', "'"),
                valid[:-1] + ",}",
                line(x=float("nan")),
            ],
            *[
                "null",
                "7",
                json.dumps(valid),
                valid.replace('"u"', '"\t"'),
                line(x=1)[:-2] + "01}",
            ],
        ],
        "no_uuid": [
            "{}",
            line(uuid=None),
            line(uuid=""),
            valid.replace("uuid", "UUID"),
        ],
        "bad_time": [
            line(_airbyte_extracted_at=None),
            *(line(timestamp=t) for t in invalid_timestamps),
        ],
        "loaded": [
            valid,
            f" {valid}\r",
            line(uuid=" "),
            line(timestamp=None),
            line(unreadable="x"),
        ],
    }
    expected = {
        text: status for status, lines in lines_by_status.items() for text in lines
    }
    actual = collect_by_key(parse(expected), "line_id", "status")
    assert {text: actual[line_id] for line_id, text in enumerate(expected)} == expected


def test_fields_load_as_strings_and_timestamps_as_utc(parse):
    text = line(
        uuid=7,
        event="overridden",
        distinct_id=' "é"\n',
        timestamp="2025-06-30T18:05:12.5-07:00",
        team_id=True,
        Event="another field",
    )
    loaded_df = loaded_events(
        parse([text[:-1] + ',"event":null,"properties":{"a":[1]}}'])
    )
    (row,) = collect_rows(
        loaded_df, "uuid", "event", "distinct_id", "properties", "team_id", "timestamp"
    )
    assert row == (
        "7",
        None,
        ' "é"\n',
        '{"a":[1]}',
        "true",
        at("2025-07-01 01:05:12.5"),
    )


def test_utc_offsets_under_24_hours_are_applied(parse):
    offsets = ["-00:00", "-00:30", "+05:45", "+23:59", "-23:59", "+24:00"]
    loaded_df = loaded_events(
        parse(line(timestamp=f"2025-07-01T00:00:00{offset}") for offset in offsets)
    )
    utc_times = [
        "07-01 00:00",
        "07-01 00:30",
        "06-30 18:15",
        "06-30 00:01",
        "07-01 23:59",
    ]
    assert collect_by_key(loaded_df, "line_id", "timestamp") == dict(
        enumerate(at(f"2025-{t}") for t in utc_times)
    )


def test_line_is_flagged_only_when_airbyte_meta_has_changes(parse):
    unflagged = [None, {}, {"changes": None}, {"changes": []}]
    unflagged += ['{"changes":[1]}', [{"changes": [1]}]]
    flagged = [
        {"changes": value}
        for value in ([{"field": "x"}], [None], "", "[]", {}, 0, False)
    ]
    loaded_df = loaded_events(
        parse(line(_airbyte_meta=meta) for meta in unflagged + flagged)
    )
    changes = collect_by_key(loaded_df, "line_id", "_airbyte_meta.changes")
    expected = [False] * len(unflagged) + [True] * len(flagged)
    assert [
        changes[line_id] is not None for line_id in range(len(expected))
    ] == expected


def test_feed_load_is_idempotent(spark, tmp_path, target):
    source_dir = write_sources(
        tmp_path, event_feed_lines=make_feed_rows([line(), line(), "{"])
    )
    for _ in range(2):
        event_feed_load(spark, source_dir, target_dir=target)

    tables = Workspace(spark, source_dir, target_dir=target).tables
    events_df = tables.feed_events.read()
    assert collect_by_key(events_df, "line_id", "uuid") == {0: "u", 1: "u"}
    assert events_df.drop("file_name", "line_id").schema == SCHEMAS["product_events"]
    assert collect_rows(tables.feed_quarantine.read()) == [("f", 2, "{", "malformed")]


def test_feed_correction_is_applied_once_and_matches_full_build(
    spark, tmp_path, target
):
    correction = line(distinct_id="org-b", timestamp="2025-06-21T00:00:00Z")
    source_dir = write_sources(
        tmp_path,
        product_events=[delivery("u")],
        event_feed_lines=make_feed_rows([correction]),
    )
    mart_table = Workspace(spark, source_dir, target_dir=target).tables.daily_activity

    changes_df = event_feed_to_daily_mart(spark, source_dir, target_dir=target)
    incremental_result = collect_result(mart_table.read())

    assert collect_by_key(changes_df, "org_id", "change_type") == {
        "a": "deleted",
        "b": "inserted",
    }
    assert (
        collect_rows(event_feed_to_daily_mart(spark, source_dir, target_dir=target))
        == []
    )
    daily_run(spark, source_dir, target_dir=target)
    assert_results_equal(collect_result(mart_table.read()), incremental_result)


def test_streamed_lines_appear_in_mart_after_next_refresh(spark, tmp_path, target):
    feed_rows = make_feed_rows([line(uuid="v", distinct_id="org-b")])
    source_dir = write_sources(
        tmp_path, product_events=[delivery("u")], event_feed_lines=feed_rows
    )
    stream_feed_load(spark, source_dir, target_dir=target)
    mart_df = org_daily_incremental(
        spark, source_dir, catch_up_days=0, target_dir=target
    )
    assert collect_by_key(mart_df, "org_id", "total_event_count") == {"a": 1, "b": 1}
