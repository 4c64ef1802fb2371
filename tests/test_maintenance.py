"""Jobs run against an existing target must produce the same result as a full build."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

from orgpulse.models.change_logs import find_overlapping_versions
from orgpulse.plans import builds, erasure, feed, publishing
from orgpulse.plans.account_history import account_history
from orgpulse.plans.catch_up import warehouse_catch_up
from orgpulse.plans.directories import users_merge
from orgpulse.plans.erasure import erase_deleted_users, user_erasure
from orgpulse.plans.incremental import (
    merge_deliveries,
    org_daily_incremental,
    stg_events_incremental,
)
from orgpulse.plans.runs import daily_run, weekly_run
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_matches_definition,
    assert_results_equal,
    collect_result,
    collect_rows,
)
from tests.support.merged import write_merged_sources
from tests.support.rows import (
    account,
    at,
    change,
    delivery,
    create_df,
    append_source_file,
    create_source_df,
    user,
    write_sources,
)
from tests.support.stops import stopping


def assert_matches_full_build(workspace, source_dir):
    for table in (
        workspace.tables.daily_activity,
        workspace.tables.adoption,
        workspace.tables.readiness,
    ):
        assert_matches_definition(table.read(), source_dir, table.name)


def test_refresh_reattributes_history_of_reassigned_users(
    spark, messy_sources, tmp_path, target
):
    for job in (daily_run, users_merge, org_daily_incremental, weekly_run):
        job(spark, messy_sources, target_dir=target)
    merged_dir = write_merged_sources(messy_sources, tmp_path, ["product_users"])
    assert_matches_full_build(
        Workspace(spark, messy_sources, target_dir=target), merged_dir
    )


def test_ai_share_is_correct_when_mart_lags_staging(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, product_events=[delivery(0)])
    org_daily_incremental(spark, source_dir, target_dir=target)
    append_source_file(
        source_dir, "product_events", [delivery(n, "ai_x:suggested") for n in (1, 2, 3)]
    )
    stg_events_incremental(spark, source_dir, target_dir=target)
    scorecards_df = weekly_run(spark, source_dir, target_dir=target)
    assert collect_rows(scorecards_df, "ai_tickets_pct") == [(Decimal("75.00"),)]


def test_catch_up_matches_full_build_after_interruption(
    spark, messy_sources, tmp_path, target
):
    daily_run(spark, messy_sources, target_dir=target)
    with stopping("fct_org_daily_activity", version=2):
        warehouse_catch_up(spark, messy_sources, target_dir=target)
    first_result = collect_result(
        warehouse_catch_up(spark, messy_sources, target_dir=target)
    )
    workspace = Workspace(spark, messy_sources, target_dir=target)
    assert_matches_full_build(workspace, write_merged_sources(messy_sources, tmp_path))

    version = workspace.tables.daily_activity.version()
    with patch.object(
        feed, "parse_lines", side_effect=AssertionError("no line is new")
    ):
        assert_results_equal(
            collect_result(warehouse_catch_up(spark, messy_sources, target_dir=target)),
            first_result,
        )
    assert workspace.tables.daily_activity.version() == version


def test_external_readers_see_only_latest_complete_snapshot(spark, tmp_path, target):
    source_dir = write_sources(
        tmp_path, product_events=[delivery(1, happened="2025-06-01")]
    )
    publishing.dashboard_publish(spark, source_dir, target_dir=target)
    append_source_file(
        source_dir,
        "product_events",
        [delivery(n, extracted="2025-06-21") for n in (1, 2)],
    )
    publishing.dashboard_publish(spark, source_dir, target_dir=target)
    append_source_file(source_dir, "product_events", [delivery(3)])
    injected_failure = patch.object(
        publishing, "customer_overview", side_effect=RuntimeError("stopped")
    )
    with injected_failure, pytest.raises(RuntimeError, match="stopped"):
        publishing.dashboard_publish(spark, source_dir, target_dir=target)

    parquet_glob = f"{target}/published/current/fct_org_daily_activity/**/*.parquet"
    mart = duckdb.sql(
        f"SELECT org_id, activity_date, total_event_count FROM '{parquet_glob}'"
    )
    assert mart.fetchall() == [("a", date(2025, 6, 20), 2)]
    assert (
        len(Workspace(spark, source_dir, target_dir=target).tables.unused_folders())
        == 2
    )


@pytest.fixture
def with_leavers(tmp_path):
    """Write sources with synthetic user IDs; only ``gone`` and ``ghost`` should be erased."""
    events = [
        delivery("alone", sender="gone", happened="2025-06-01"),
        delivery("corrected to them", sender="stays"),
        delivery("corrected to them", sender="gone", extracted="2025-06-21"),
        delivery("corrected away", sender="gone"),
        delivery("corrected away", sender="stays", extracted="2025-06-21"),
        delivery("flagged", sender="gone", flagged=True),
        delivery("system", sender="org-a", happened="2025-06-02"),
    ]
    deletions = enumerate(["gone", "ghost", "org-a", "stays"])
    updates = [
        change(sequence_no, user(user_id, "b"), deleted=True)
        for sequence_no, user_id in deletions
    ]
    updates += [updates[0], change(9, user("stays", "b"))]
    users = [user("gone", "a"), user("stays", "a")]
    return write_sources(
        tmp_path, product_events=events, product_users=users, user_updates=updates
    )


EXPECTED_RECEIPTS = [("ghost", None, 0, 0, 0, 0), ("gone", "a", 4, 2, 2, 1)]


def find_files_containing_user(target_dir, user_id):
    files = (
        path
        for path in Path(target_dir).rglob("*.parquet")
        if "receipts" not in str(path)
    )
    return [
        path
        for path in files
        if repr(user_id) in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_erasure_removes_user_from_files_written_by_run(spark, with_leavers, target):
    workspace = Workspace(spark, with_leavers, target_dir=target)
    builds.copy_raw_events(workspace)
    assert sorted(collect_rows(erase_deleted_users(workspace))) == EXPECTED_RECEIPTS
    raw_rows = sorted(
        collect_rows(workspace.tables.raw_events.read(), "uuid", "distinct_id")
    )
    assert raw_rows == [("corrected away", "stays"), ("system", "org-a")]
    assert find_files_containing_user(target, "gone") == []


def test_erasure_persists_across_interruption_and_later_builds(
    spark, with_leavers, target
):
    daily_run(spark, with_leavers, target_dir=target)
    with stopping("stg_product_events", version=2):
        user_erasure(spark, with_leavers, target_dir=target)
    assert (
        sorted(collect_rows(user_erasure(spark, with_leavers, target_dir=target)))
        == EXPECTED_RECEIPTS
    )
    workspace = Workspace(spark, with_leavers, target_dir=target)
    for _ in range(2):
        daily_counts = sorted(
            collect_rows(
                workspace.daily_activity(), "activity_date", "total_event_count"
            )
        )
        assert daily_counts == [(date(2025, 6, 2), 1), (date(2025, 6, 20), 1)]
        unused_dirs = tuple(workspace.tables.unused_folders())
        assert all(
            str(path).startswith(unused_dirs)
            for path in find_files_containing_user(target, "gone")
        )
        daily_run(spark, with_leavers, target_dir=target)


def test_erasure_rerun_removes_events_redelivered_under_other_senders(
    spark, with_leavers, target
):
    workspace = Workspace(spark, with_leavers, target_dir=target)
    raw = workspace.tables.raw_events
    staged = workspace.tables.staged_events
    seen = workspace.tables.seen_events
    builds.copy_raw_events(workspace)
    erase_deleted_users(workspace)
    redelivered_df = create_source_df(
        spark, "product_events", [delivery("alone", None, None, None)] * 2
    )
    raw.replace(raw.read().unionByName(redelivered_df))
    merge_deliveries(staged, redelivered_df)
    seen.append(staged.read())
    assert sorted(collect_rows(erase_deleted_users(workspace))) == EXPECTED_RECEIPTS
    for table in (raw, staged, seen):
        assert sorted(collect_rows(table.read(), "uuid")) == [
            ("corrected away",),
            ("system",),
        ]
    assert (
        staged.dates_changed_since(staged.version() - 1)
        == seen.dates_changed_since(1)
        == {None}
    )


def test_second_erasure_completes_interrupted_run_without_double_counting(
    spark, with_leavers, target
):
    workspace = Workspace(spark, with_leavers, target_dir=target)
    builds.copy_raw_events(workspace)
    with stopping("erasure_receipts", version=1, committed=True):
        erase_deleted_users(workspace)
    append_source_file(
        with_leavers, "user_updates", [change(10, user("stays", None), deleted=True)]
    )
    for _ in range(2):
        assert sorted(collect_rows(erase_deleted_users(workspace))) == [
            *EXPECTED_RECEIPTS,
            ("stays", "a", 1, 1, 1, 1),
        ]
        assert collect_rows(workspace.daily_activity(), "activity_date") == [
            (date(2025, 6, 2),)
        ]
        for table in (workspace.tables.raw_events, workspace.tables.staged_events):
            assert (
                collect_rows(table.read(), "uuid") == [("system",)]
                and table.version() == 2
            )
    assert len(collect_rows(workspace.tables.erased_events.read())) == 3


def test_large_erasure_removes_rows_left_by_interrupted_run(
    spark, with_leavers, target
):
    workspace = Workspace(spark, with_leavers, target_dir=target)
    builds.copy_raw_events(workspace)
    with patch.object(erasure, "fits_broadcast", return_value=False):
        with stopping("erasure_receipts", version=1, committed=True):
            erase_deleted_users(workspace)
        assert sorted(collect_rows(erase_deleted_users(workspace))) == EXPECTED_RECEIPTS
    for table in (workspace.tables.raw_events, workspace.tables.staged_events):
        assert sorted(collect_rows(table.read(), "uuid")) == [
            ("corrected away",),
            ("system",),
        ]


def test_late_arriving_change_turns_noop_update_into_new_version(
    spark, tmp_path, target
):
    def make_update(sequence_no, day, arr, **kwargs):
        return change(sequence_no, account("k", "a", arr), f"2025-06-{day}", **kwargs)

    def refresh_and_verify_history():
        history_df = account_history(spark, source_dir, target_dir=target)
        assert_matches_definition(history_df, source_dir, "account_history")
        columns = ["version_no", "current_arr__c", "valid_from", "valid_to"]
        return sorted(collect_rows(history_df.filter("id = 'k'"), *columns))

    updates = [
        make_update(1, 12, 1.0),
        make_update(2, 20, 1.0, deleted=True),
        make_update(3, 25, 1.0),
    ]
    accounts = [account("k", "a", 1.0), account("untouched", "a")]
    source_dir = write_sources(
        tmp_path, crm_accounts=accounts, account_updates=updates * 2
    )
    changed_at, reverted_at, deleted_at, restored_at = (
        at(f"2025-06-{day}") for day in (10, 12, 20, 25)
    )
    assert refresh_and_verify_history() == [
        (1, 1.0, None, deleted_at),
        (2, 1.0, restored_at, None),
    ]
    append_source_file(
        source_dir,
        "account_updates",
        [make_update(5, 10, 7.0), make_update(4, 10, 6.0)],
    )
    assert refresh_and_verify_history() == [
        *[(1, 1.0, None, changed_at), (2, 7.0, changed_at, reverted_at)],
        *[(3, 1.0, reverted_at, deleted_at), (4, 1.0, restored_at, None)],
    ]


def test_detects_overlapping_versions(spark):
    versions = [
        ("k", 1, None, 5),
        ("k", 2, 5, 9),
        ("k", 3, 8, None),
        ("k", 4, 12, None),
    ]
    history_df = create_df(
        spark, "id string, version_no long, valid_from int, valid_to int", versions
    )
    assert sorted(collect_rows(find_overlapping_versions(history_df))) == [
        ("k", 2),
        ("k", 3),
    ]
