"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import sleep
from unittest.mock import patch

import pytest

from orgpulse.catalog import discover_jobs
from orgpulse.plans.feed import event_feed_load
from orgpulse.sinks.files import Folder
from orgpulse.sinks.table import FOLDERS_PER_GENERATION
from orgpulse.sinks.warehouse import Warehouse
from orgpulse.streaming.feed import stream_feed_load
from orgpulse.streaming.monitors import (
    stream_org_silence_alerts,
    stream_quality_monitor,
)
from orgpulse.streaming.runner import TriggerConfig
from orgpulse.streaming.usage import stream_ai_acceptance, stream_hourly_usage
from tests.support.compare import assert_matches_definition, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.rows import at, delivery, append_source_file, write_sources
from tests.support.stops import stopping

STREAMED_TABLES = ("product_events", "event_feed_lines")


@pytest.fixture(scope="module")
def three_files(tmp_path_factory):
    """Return a source directory with each streamed table split across three unordered files."""
    source_dir = str(tmp_path_factory.mktemp("streamed"))
    for table, rows in generate_messy_tables(seed=3, bursts=150).items():
        num_files = 3 if table in STREAMED_TABLES else 1
        for file_index in range(num_files):
            append_source_file(source_dir, table, rows[file_index::num_files])
    return source_dir


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_stg_product_events", "stg_product_events"),
        ("stream_org_daily_activity", "live_daily_activity"),
        ("stream_feed_load", "feed_quarantine"),
        ("stream_hourly_usage", "hourly_usage"),
        ("stream_quality_monitor", "sync_quality"),
        ("stream_ai_acceptance", "ai_acceptance"),
        ("stream_org_silence_alerts", "silence_alerts"),
    ],
)
def test_restart_after_second_batch_failure_is_exactly_once(
    spark, three_files, target, name, last_table, committed
):
    def run_stream():
        return discover_jobs()[name](
            spark, three_files, TriggerConfig(files_per_batch=1), target_dir=target
        )

    with stopping(last_table, version=2, committed=committed):
        run_stream()
    assert_matches_definition(run_stream(), three_files, name)


def patch_checkpoint_dir(checkpoint_root):
    return patch.object(
        Warehouse, "stream_checkpoint", lambda _, name: f"{checkpoint_root}/{name}"
    )


def test_feed_stream_can_follow_batch_load_or_restart_with_new_checkpoint(
    spark, tmp_path, target
):
    lines = generate_messy_tables(seed=4, bursts=40)["event_feed_lines"]
    source_dir = write_sources(tmp_path, event_feed_lines=lines[0::3])
    event_feed_load(spark, source_dir, target_dir=target)
    for file_index in (1, 2):
        append_source_file(source_dir, "event_feed_lines", lines[file_index::3])
        with patch_checkpoint_dir(tmp_path / str(file_index)):
            summary_df = stream_feed_load(spark, source_dir, target_dir=target)
        assert_matches_definition(summary_df, source_dir, "stream_feed_load")
    assert event_feed_load(spark, source_dir, target_dir=target).count() == len(lines)


def test_running_totals_reject_batches_from_another_checkpoint(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, product_events=[delivery(1)])
    stream_quality_monitor(spark, source_dir, target_dir=target)
    with patch_checkpoint_dir(tmp_path), pytest.raises(
        Exception, match="another checkpoint"
    ):
        stream_quality_monitor(spark, source_dir, target_dir=target)


@pytest.fixture
def own_scratch(spark, tmp_path):
    """Yield a scratch directory isolated from other Spark sessions on this machine."""
    original_dir = spark.conf.get("spark.checkpoint.dir", None)
    scratch_dir = tmp_path / "scratch"
    sql_conf = spark._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(scratch_dir))
    yield scratch_dir
    sql_conf.setConfString("spark.checkpoint.dir", original_dir or "")


def test_scratch_tables_directories_and_filesystem_calls_stay_bounded_across_batches(
    spark, tmp_path, target, own_scratch
):
    source_dir = write_sources(tmp_path)
    call_counts = []
    for run_index in range(3):
        for file_index in range(FOLDERS_PER_GENERATION):
            append_source_file(
                source_dir, "product_events", [delivery((run_index, file_index))]
            )
        with patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as mock_has:
            hourly_df = stream_hourly_usage(
                spark, source_dir, TriggerConfig(1), target_dir=target
            )
        call_counts.append(mock_has.call_count)
    assert collect_rows(hourly_df, "event_count") == [(3 * FOLDERS_PER_GENERATION,)]
    assert list(own_scratch.iterdir()) == [] and call_counts[2] <= 1.1 * call_counts[1]
    assert len(Warehouse(spark, target).seen_events.read().inputFiles()) == 3


def test_acceptance_after_midnight_matches_suggestions_across_batches(
    spark, tmp_path, target
):
    source_dir = write_sources(tmp_path)

    def ingest_and_get_rates(*events):
        raw_events = [
            delivery(timestamp, name, "u", timestamp) for name, timestamp in events
        ]
        append_source_file(source_dir, "product_events", raw_events)
        rates_df = stream_ai_acceptance(spark, source_dir, target_dir=target)
        return collect_rows(
            rates_df, "activity_date", "suggestions", "accepted_suggestions"
        )

    day = date(2025, 6, 20)
    assert ingest_and_get_rates(("ai_x:suggested", "2025-06-20 23:55")) == [(day, 1, 0)]
    assert ingest_and_get_rates(("ai_x:accepted", "2025-06-21 00:05")) == [(day, 1, 1)]
    assert ingest_and_get_rates(("issue:opened", "2025-06-20 12:00")) == [(day, 1, 1)]
    late_events = [
        ("ai_x:suggested", "2025-06-20 23:54:59"),
        ("ai_x:suggested", "2025-06-20 23:59"),
    ]
    assert ingest_and_get_rates(*late_events) == [(day, 3, 2)]


def test_inactivity_opens_alerts_and_late_events_split_or_retract_them(
    spark, tmp_path, target
):
    source_dir = write_sources(tmp_path)

    def ingest_and_get_alerts(*days, today=date(2025, 6, 30)):
        if days:
            append_source_file(
                source_dir,
                "product_events",
                [delivery(d, happened=f"2025-{d}") for d in days],
            )
        alerts_df = stream_org_silence_alerts(
            spark, source_dir, target_dir=target, today=today
        )
        return sorted(
            collect_rows(alerts_df, "silent_since", "resumed_at", "silent_days")
        )

    first_ts = at("2025-06-03")
    middle_ts = at("2025-06-17")
    last_ts = at("2025-06-24")
    assert ingest_and_get_alerts("06-03", "07-20") == [(first_ts, None, 28)]
    assert ingest_and_get_alerts("06-17") == [
        (first_ts, middle_ts, 14),
        (middle_ts, None, 14),
    ]
    assert ingest_and_get_alerts("06-10", "06-24") == []
    assert ingest_and_get_alerts(today=date(2025, 7, 1)) == [(last_ts, None, 8)]
    assert ingest_and_get_alerts(today=date(2025, 7, 20)) == [
        (last_ts, at("2025-07-20"), 26)
    ]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, product_events=[delivery(1)])
    stream_quality_monitor(spark, source_dir, target_dir=target)
    os.utime(append_source_file(source_dir, "product_events", [delivery(2)]), (1, 1))
    totals_df = stream_quality_monitor(spark, source_dir, target_dir=target)
    assert collect_rows(totals_df, "row_count") == [(2,)]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, product_events=[delivery(1)])
    trigger = TriggerConfig(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_quality_monitor, spark, source_dir, trigger, target_dir=target
        )
        while not (spark.streams.active or future.done()):
            sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_source_file(source_dir, "product_events", [delivery(2)])
            # Wait twice: the in-flight trigger may have listed files before this one was written.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "row_count") == [(2,)]
