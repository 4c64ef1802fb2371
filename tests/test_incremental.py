"""Tests that daily incremental refreshes and backfills match a full build."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest

from orgpulse.models.staging import STAGED_COLUMNS
from orgpulse.plans import incremental
from orgpulse.plans.runs import daily_run
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_matches_definition,
    collect_by_key,
    collect_rows,
)
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    at,
    delivery,
    append_source_file,
    organization,
    create_source_df,
    user,
    write_sources,
)
from tests.support.stops import stopping

FIRST_LOAD = [
    delivery("moved", happened="2025-06-01"),
    delivery("untouched", happened="2025-06-02"),
    delivery("flagged later", happened="2025-06-03"),
    delivery("dated later", happened=None),
]
SECOND_LOAD = [
    delivery("moved", sender="org-b", happened="2025-06-05", extracted="2025-06-30"),
    delivery(
        "flagged later", happened="2025-06-04", extracted="2025-06-30", flagged=True
    ),
    delivery("dated later", happened="2025-06-05", extracted="2025-06-30"),
    delivery("very late", happened="2025-02-01", extracted="2025-06-30"),
]


@pytest.fixture
def work(spark, tmp_path, target):
    """Return a workspace with the first load in the target and the second pending in the sources."""
    source_dir = write_sources(tmp_path, product_events=FIRST_LOAD)
    work = Workspace(spark, source_dir, target_dir=target)
    run_incremental_refresh(work)
    append_source_file(source_dir, "product_events", SECOND_LOAD)
    return work


def run_incremental_refresh(work):
    return incremental.org_daily_incremental(
        work.spark, work.sources.folder, catch_up_days=0, target_dir=work.tables.folder
    )


def test_load_rewrites_only_affected_dates_and_is_idempotent(work):
    mart_table = work.tables.daily_activity
    for _ in range(2):
        assert_matches_definition(
            run_incremental_refresh(work), work.sources.folder, "fct_org_daily_activity"
        )
        assert mart_table.version() == 2
    assert mart_table.dates_changed_since(1) == {
        "2025-02-01",
        "2025-06-01",
        "2025-06-05",
        None,
    }
    assert collect_by_key(work.staged_events(), "uuid", "load_no") == {
        "untouched": 1,
        "flagged later": 1,
        "moved": 2,
        "dated later": 2,
        "very late": 2,
    }


@pytest.mark.parametrize("table", ["stg_product_events", "fct_org_daily_activity"])
def test_interrupted_load_can_be_retried(work, table):
    with stopping(table, version=2):
        run_incremental_refresh(work)
    assert len(collect_rows(work.daily_activity())) == len(FIRST_LOAD)
    assert_matches_definition(
        run_incremental_refresh(work), work.sources.folder, "fct_org_daily_activity"
    )


def test_refresh_resumes_from_full_daily_run_and_picks_up_new_users(work):
    daily_run(work.spark, work.sources.folder, target_dir=work.tables.folder)
    new_event = delivery("newest", sender="newcomer", extracted="2025-07-01")
    append_source_file(work.sources.folder, "product_events", [new_event])
    append_source_file(work.sources.folder, "product_users", [user("newcomer", "c")])
    append_source_file(
        work.sources.folder, "product_orgs", [organization("c", name="New")]
    )
    assert_matches_definition(
        run_incremental_refresh(work), work.sources.folder, "fct_org_daily_activity"
    )
    assert work.tables.daily_activity.dates_changed_since(2) == {"2025-06-20"}


def test_run_before_source_sync_does_not_skip_late_arriving_data(
    spark, tmp_path, target
):
    source_dir = write_sources(tmp_path, product_events=FIRST_LOAD)
    options = {"target_dir": target, "today": date(2025, 7, 20)}
    incremental.stg_events_incremental(spark, source_dir, **options)
    append_source_file(source_dir, "product_events", SECOND_LOAD)
    staged_df = incremental.stg_events_incremental(spark, source_dir, **options)
    assert_matches_definition(
        staged_df.drop("load_no"), source_dir, "stg_product_events"
    )


def test_late_rows_extracted_at_or_before_watermark_are_merged(work):
    timestamps = ["2025-06-20 10:59", "2025-06-20 11:00", "2025-06-30", "2025-06-29"]
    for load_no, batch in [(2, timestamps[:2]), (3, timestamps[2:])]:
        append_source_file(
            work.sources.folder,
            "product_events",
            [delivery(t, extracted=t) for t in batch],
        )
        assert_matches_definition(
            run_incremental_refresh(work), work.sources.folder, "fct_org_daily_activity"
        )
        load_no_by_uuid = collect_by_key(work.staged_events(), "uuid", "load_no")
        assert [load_no_by_uuid[timestamp] for timestamp in batch] == [load_no] * 2


def test_load_recomputes_only_affected_org_days(spark, tmp_path):
    events = [
        delivery(event_id, sender=f"org-{event_id % 50}") for event_id in range(500)
    ]
    work = Workspace(spark, write_sources(tmp_path, product_events=events))
    incremental.refresh_daily_tables(work)
    correction = [delivery(7, sender="org-8", extracted="2025-06-21"), events[9]]
    append_source_file(work.sources.folder, "product_events", correction)
    reprocessed_rows = []

    def aggregate_spy(mapped_df):
        reprocessed_rows.extend(collect_rows(mapped_df, "org_id"))
        return work.mart_rows_of_mapped(mapped_df)

    refresh_mart = partial(
        incremental.follow_changes, work, work.tables.daily_activity, aggregate_spy
    )
    incremental.refresh_staged_events(work, after_each_load=refresh_mart)
    assert Counter(reprocessed_rows) == {("7",): 9, ("8",): 11}
    assert_matches_definition(
        work.daily_activity(), work.sources.folder, "fct_org_daily_activity"
    )


def test_min_and_max_timestamps_are_merged(spark, tmp_path):
    events = [
        delivery(bound, happened=bound, extracted=bound)
        for bound in (datetime.min, datetime.max)
    ]
    source_dir = write_sources(tmp_path, product_events=events)
    staged_df = incremental.stg_events_incremental(spark, source_dir, catch_up_days=1)
    assert collect_by_key(staged_df, "activity_date", "load_no") == {
        date.min: 1,
        date.max: 2,
    }


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, no_broadcasts):
    events = generate_messy_tables(seed=2, bursts=60)["product_events"]
    work = Workspace(spark, write_sources(tmp_path, product_events=events))
    for batch in (events[0::3], events[1::3], events[2::3], events[0::2]):
        deliveries_df = create_source_df(spark, "product_events", batch)
        incremental.merge_deliveries(work.tables.staged_events, deliveries_df)
    staged_df = work.staged_events().select(*STAGED_COLUMNS)
    assert_matches_definition(staged_df, work.sources.folder, "stg_product_events")
    assert work.tables.staged_events.dates_changed_since(3) == set()


def test_backfill_rebuilds_only_requested_date_range(work):
    mart_df = incremental.org_daily_backfill(
        work.spark,
        work.sources.folder,
        first=date(2025, 2, 1),
        last=date(2025, 6, 2),
        target_dir=work.tables.folder,
        today=date(2025, 7, 4),
    )
    initial_loaded_at = at("2025-06-30 23:00")
    backfill_loaded_at = at("2025-07-04 23:00")
    assert collect_by_key(mart_df, "activity_date", "_loaded_at") == {
        date(2025, 2, 1): backfill_loaded_at,
        date(2025, 6, 2): backfill_loaded_at,
        date(2025, 6, 3): initial_loaded_at,
        None: initial_loaded_at,
    }


def test_backfill_rejects_reversed_range_and_missing_mart(spark, empty_sources):
    start_date = date(2025, 6, 1)
    end_date = date(2025, 6, 2)
    with pytest.raises(ValueError, match="holds no date"):
        incremental.org_daily_backfill(spark, empty_sources, end_date, start_date)
    with pytest.raises(FileNotFoundError, match="must be built"):
        incremental.org_daily_backfill(spark, empty_sources, start_date, end_date)
