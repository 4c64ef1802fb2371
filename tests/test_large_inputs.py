"""Large-input code paths match the small-input results and avoid unnecessary shuffles."""

import re
from datetime import date
from hashlib import sha256
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, when

from orgpulse.catalog import discover_jobs
from orgpulse.models import staging
from orgpulse.operators import repeated_keys, sequences, skew
from orgpulse.plans import (
    adoption_history,
    builds,
    erasure,
    incremental,
    publishing,
    runs,
)
from orgpulse.plans.directories import merge_user_changes
from orgpulse.quality import checks, suites
from orgpulse.reports import journeys
from orgpulse.session import setting
from orgpulse.sinks.table import Table
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_matches_definition,
    assert_results_equal,
    collect_result,
    collect_rows,
)
from tests.support.merged import write_merged_sources
from tests.support.messy import generate_messy_tables
from tests.support.rows import change, delivery, append_source_file, user, write_sources
from tests.support.scans import counting_scans
from tests.support.stops import stopping

SHUFFLE_BY_UUID = "hashpartitioning(uuid"


@pytest.fixture(scope="module")
def tight_spark(spark):
    """Return a session that disables auto-broadcast and splits even small tables across tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    session.conf.set("spark.sql.files.maxPartitionNum", 2)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("large"), **generate_messy_tables(seed=4, bursts=60)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_written():
    """Yield a function that returns the plans of Parquet writes so far, filtered by path substring."""
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        yield lambda path_substring: [
            get_executed_plan(call.args[0]._df)
            for call in write_spy.call_args_list
            if path_substring in call.args[1]
        ]


@pytest.fixture
def crowded_bitmaps(monkeypatch):
    """Shrink the bitmap to force hash collisions."""
    monkeypatch.setattr(skew, "_BITMAP_WORDS", 4)


def test_bitmap_anti_join_matches_plain_anti_join(tight_spark, crowded_bitmaps):
    left_df = tight_spark.range(900).withColumn("key", nullif(col("id") % 400, lit(3)))
    right_df = left_df.filter("key % 3 = 0 or key is null")
    unmatched_df = skew.anti_join_with_bitmap(
        left_df, right_df, ["key"], together=["id"]
    )
    assert_results_equal(
        collect_result(unmatched_df),
        collect_result(left_df.filter("key % 3 != 0 or key is null")),
    )


def test_erasure_does_not_diff_or_repartition_retained_rows(
    tight_spark, tmp_path, plans_written
):
    events = [delivery(1, sender="gone", happened=None), delivery(2, sender="gone")]
    events += [
        delivery(2, sender="stays", extracted="2025-06-19"),
        delivery(3, sender="stays"),
    ]
    users = [user("gone", "a"), user("stays", "a")]
    updates = [change(1, users[0], deleted=True)]
    tables = {"product_events": events, "product_users": users, "user_updates": updates}
    workspace = Workspace(tight_spark, write_sources(tmp_path, **tables))
    builds.copy_raw_events(workspace)
    with patch.object(
        Table, "dates_changed_since", side_effect=AssertionError("compared")
    ):
        assert collect_rows(erasure.erase_deleted_users(workspace)) == [
            ("gone", "a", 2, 2, 2, 1)
        ]
    assert (
        plans_written("stg_product_events/_data/write=v2")[0].splitlines()[1]
        == "+- Union"
    )
    assert collect_rows(workspace.staged_events(), "uuid") == [("3",)]
    assert collect_rows(workspace.tables.raw_events.read(), "uuid") == [("3",)]
    daily_counts = collect_rows(
        workspace.daily_activity(), "activity_date", "total_event_count"
    )
    assert daily_counts == [(date(2025, 6, 20), 1)]


def test_staged_events_are_read_without_a_shuffle(
    tight_spark, sources, crowded_bitmaps
):
    staged_df = Workspace(tight_spark, sources).staged_events()
    assert "hashpartitioning" not in get_executed_plan(staged_df)
    assert_matches_definition(
        staged_df.drop("_airbyte_extracted_at"), sources, "stg_product_events"
    )


def test_hashed_uniqueness_check_matches_plain_check(
    spark, tight_spark, sources, target
):
    staged_df = Workspace(spark, sources).staged_events()
    null_uuid_df = staged_df.limit(3).withColumn("uuid", lit(None))
    staged_df.union(staged_df.limit(5)).union(null_uuid_df).write.parquet(target)
    suite = suites.staged_events_suite()
    plain_df, hashed_df = (
        checks.evaluate(suite, s.read.parquet(target)) for s in (spark, tight_spark)
    )
    assert SHUFFLE_BY_UUID not in get_executed_plan(hashed_df)
    assert_results_equal(collect_result(hashed_df), collect_result(plain_df))
    assert collect_rows(hashed_df.filter("column_name = 'uuid'"), "failures") == [
        (5,),
        (3,),
    ]


def test_incremental_load_looks_up_only_senders_of_affected_org_days(
    tight_spark, tmp_path
):
    users = [user(f"u{i}", str(i)) for i in range(20)]
    events = [delivery(i, sender=f"u{i}", happened=None) for i in range(20)]
    events += [
        delivery("system", sender="org-7", happened=None),
        delivery("dated", sender="u7"),
    ]
    source_dir = write_sources(tmp_path, product_events=events, product_users=users)
    workspace = Workspace(tight_spark, source_dir)
    incremental.refresh_daily_tables(workspace)
    append_source_file(
        source_dir, "product_events", [delivery("late", sender="u7", happened=None)]
    )
    with patch.object(
        incremental, "map_events", wraps=incremental.map_events
    ) as map_events_spy:
        incremental.refresh_daily_tables(workspace)
    assert sorted(collect_rows(map_events_spy.call_args.args[0], "uuid")) == [
        ("7",),
        ("late",),
        ("system",),
    ]
    assert_matches_definition(
        workspace.daily_activity(), source_dir, "fct_org_daily_activity"
    )


def test_publish_stages_events_once(tight_spark, sources, target, plans_written):
    publishing.dashboard_publish(tight_spark, sources, target_dir=target)
    assert sum(SHUFFLE_BY_UUID in plan for plan in plans_written("")) == 1
    for name in ("fct_customer_ai_adoption_30d", "fct_reference_readiness_30d"):
        published_df = tight_spark.read.parquet(f"{target}/published/current/{name}")
        assert_matches_definition(published_df, sources, name)


def test_correction_does_not_shuffle_unchanged_rows_in_its_partition(
    tight_spark, tmp_path, plans_written
):
    source_dir = write_sources(tmp_path, product_events=[delivery(i) for i in range(9)])
    workspace = Workspace(tight_spark, source_dir)
    builds.build_staged_events(workspace)
    append_source_file(
        source_dir,
        "product_events",
        [delivery(4, happened=None, extracted="2025-06-21")],
    )
    incremental.refresh_staged_events(workspace)
    assert (
        plans_written("stg_product_events/_data/write=v2")[0].splitlines()[1]
        == "+- Union"
    )
    staged_df = workspace.staged_events().drop("_airbyte_extracted_at", "load_no")
    assert_matches_definition(staged_df, source_dir, "stg_product_events")


def test_restatement_joins_both_directories_to_materialized_counts(
    tight_spark, sources
):
    restated_df = discover_jobs()["org_daily_restatement"](tight_spark, sources)
    assert not any("product_events" in file for file in restated_df.inputFiles())
    assert_matches_definition(restated_df, sources, "org_daily_restatement")


def test_initial_load_shuffles_only_by_date(tight_spark, tmp_path, plans_written):
    events = [
        delivery(1),
        delivery(2),
        delivery(2, sender="org-b", extracted="2025-06-21"),
    ]
    source_dir = write_sources(tmp_path, product_events=events)
    staged_df = incremental.stg_events_incremental(tight_spark, source_dir)
    (plan,) = plans_written("stg_product_events")
    assert (
        plan.count("hashpartitioning")
        == plan.count("hashpartitioning(activity_date")
        == 1
    )
    assert_matches_definition(staged_df, source_dir, "stg_events_incremental")


@pytest.mark.parametrize(
    "name",
    [
        "dq_failing_rows",
        "dq_scorecard_report",
        "reference_shortlist",
        "readiness_rule_sensitivity",
        "event_org_mapping",
        "ai_path_probability",
    ],
)
def test_deliveries_are_deduplicated_once_per_report(
    spark, tight_spark, sources, plans_written, name
):
    report_df = discover_jobs()[name](tight_spark, sources)
    assert SHUFFLE_BY_UUID not in get_executed_plan(report_df)
    (dedup_plan,) = (plan for plan in plans_written("") if SHUFFLE_BY_UUID in plan)
    assert (
        dedup_plan.count(SHUFFLE_BY_UUID) == 1 and "organization_id" not in dedup_plan
    )
    assert_results_equal(
        collect_result(report_df), collect_result(discover_jobs()[name](spark, sources))
    )


def test_backfill_filters_dates_before_any_shuffle(
    tight_spark, tmp_path, plans_written
):
    source_dir = write_sources(tmp_path, product_events=[delivery(1), delivery(2)])
    workspace = Workspace(tight_spark, source_dir)
    builds.build_daily_activity(workspace)
    append_source_file(
        source_dir,
        "product_events",
        [delivery(2, happened="2025-06-21", extracted="2025-06-22")],
    )
    mart_df = incremental.org_daily_backfill(
        tight_spark,
        source_dir,
        date(2025, 6, 20),
        date(2025, 6, 21),
        target_dir=workspace.tables.folder,
    )
    (plan,) = plans_written("fct_org_daily_activity/_data/write=v2")
    assert SHUFFLE_BY_UUID not in plan
    assert_matches_definition(mart_df, source_dir, "fct_org_daily_activity")


def test_historical_runs_resolve_event_versions_once(
    spark, tight_spark, sources, crowded_bitmaps
):
    run_dates = [date(2025, 6, 2), date(2025, 6, 16), date(2025, 6, 30)]
    small_df, large_df = (
        adoption_history.recent_events_as_of_runs(
            Workspace(session, sources).deliveries(), run_dates
        )
        for session in (spark, tight_spark)
    )
    assert (
        "hashpartitioning" not in get_executed_plan(large_df) and not small_df.isEmpty()
    )
    assert_results_equal(collect_result(large_df), collect_result(small_df))


def test_resumed_build_shuffles_full_event_rows_once(
    tight_spark, tmp_path, plans_written
):
    source_dir = write_sources(
        tmp_path, product_events=[delivery(1), delivery(2), delivery(2)]
    )
    workspace = Workspace(tight_spark, source_dir)
    with stopping("fct_org_daily_activity", version=1):
        runs.full_build(workspace)
    runs.full_build(workspace)
    (plan,) = plans_written("stg_product_events")
    assert plan.count("hashpartitioning") == 1
    assert_matches_definition(
        workspace.daily_activity(), source_dir, "fct_org_daily_activity"
    )


def test_publish_joins_users_and_shuffles_by_org_day_once(
    tight_spark, sources, plans_written
):
    publishing.dashboard_publish(tight_spark, sources)
    assert sum("_users_org" in plan for plan in plans_written("")) == 1
    (plan,) = plans_written("fct_org_daily_activity")
    assert len(re.findall(r"hashpartitioning\(org_id#\d+, activity_date", plan)) == 1


def test_mart_combines_skewed_and_unskewed_org_days(tight_spark, sources, monkeypatch):
    monkeypatch.setattr(repeated_keys, "_CROWD", 3)
    mart_df = Workspace(tight_spark, sources).daily_activity()
    assert "LeftSemi" in get_executed_plan(mart_df) and "LeftAnti" in get_executed_plan(
        mart_df
    )
    assert_matches_definition(mart_df, sources, "fct_org_daily_activity")


def test_load_adds_derived_columns_after_date_shuffle(
    tight_spark, tmp_path, plans_written
):
    source_dir = write_sources(
        tmp_path, product_events=[delivery(1), delivery(2, sender="u")]
    )
    staged_df = incremental.stg_events_incremental(tight_spark, source_dir)
    (plan,) = plans_written("stg_product_events")
    post_shuffle_plan, pre_shuffle_plan = plan.split("hashpartitioning(activity_date")
    for column in ("org_id_direct", "event_source", "event_category"):
        assert column in post_shuffle_plan and column not in pre_shuffle_plan
    assert_matches_definition(staged_df, source_dir, "stg_events_incremental")


def test_backfill_deduplicates_only_events_affecting_its_date_range(
    tight_spark, tmp_path
):
    backfill_date = date(2025, 6, 20)
    before_range = "2025-06-01"
    after_range = "2025-06-22"
    events = [
        delivery("leaves"),
        *(delivery(uuid, happened=before_range) for uuid in ("enters", "old")),
    ]
    source_dir = write_sources(tmp_path, product_events=events)
    workspace = Workspace(tight_spark, source_dir)
    builds.build_daily_activity(workspace)
    moved_out = delivery("leaves", happened=None, extracted=after_range)
    moved_in = delivery("enters", sender="org-b", extracted=after_range)
    append_source_file(source_dir, "product_events", [moved_out, moved_in])
    with patch.object(
        staging, "settle_repeats", wraps=staging.settle_repeats
    ) as dedup_spy:
        mart_df = incremental.org_daily_backfill(
            tight_spark,
            source_dir,
            backfill_date,
            backfill_date,
            target_dir=workspace.tables.folder,
        )
    assert set(collect_rows(dedup_spy.call_args.args[0], "uuid")) == {
        ("enters",),
        ("leaves",),
    }
    daily_counts = sorted(
        collect_rows(mart_df, "org_id", "activity_date", "total_event_count")
    )
    assert daily_counts == [("a", date(2025, 6, 1), 2), ("b", backfill_date, 1)]


def test_user_join_shuffles_presorted_events_without_derived_columns(
    tight_spark, tmp_path
):
    senders = ["u", "unknown", "org-b", None, "u"]
    events = [delivery(i, sender=sender) for i, sender in enumerate(senders)]
    users = [user("u", "a"), user("org-b", "c")]
    source_dir = write_sources(tmp_path, product_events=events, product_users=users)
    mapped_df = discover_jobs()["event_org_mapping"](tight_spark, source_dir)
    _, pre_shuffle_plan = get_executed_plan(mapped_df).split("hashpartitioning", 1)
    assert (
        "Sort [distinct_id" in pre_shuffle_plan
        and "event_category" not in pre_shuffle_plan
    )
    assert_matches_definition(mapped_df, source_dir, "event_org_mapping")


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_clustered_join_salts_only_hot_keys(tight_spark, hot_rows):
    join_key = when(col("id") < hot_rows, col("id") % 2).otherwise(col("id") % 20)
    left_df = tight_spark.range(4000).withColumn("key", nullif(join_key, lit(1)))
    right_df = tight_spark.range(30).select(
        (col("id") % 15).alias("key"), col("id").alias("tag")
    )
    joined_df = skew.join_clustered(left_df, right_df, ["key"], ["id"], "left")
    assert ("_salt" in get_executed_plan(joined_df)) == bool(hot_rows)
    assert_results_equal(
        collect_result(joined_df), collect_result(left_df.join(right_df, "key", "left"))
    )


def test_resumed_scorecard_looks_up_only_recent_senders(tight_spark, tmp_path):
    events = [
        delivery("recent", "ai_reply:accepted"),
        delivery("old", happened="2025-03-01"),
    ]
    source_dir = write_sources(tmp_path, product_events=events)
    workspace = Workspace(tight_spark, source_dir)
    with stopping("fct_org_daily_activity", version=1, committed=True):
        runs.full_build(workspace)
    with patch.object(staging, "with_org", wraps=staging.with_org) as with_org_spy:
        runs.full_build(workspace)
    assert [
        collect_rows(call.args[0], "uuid") for call in with_org_spy.call_args_list
    ] == [[("recent",)]]
    assert_matches_definition(
        workspace.tables.adoption.read(), source_dir, "fct_customer_ai_adoption_30d"
    )


def test_scratch_tables_use_zstd_compression(tight_spark, sources):
    workspace = Workspace(tight_spark, sources)
    files = workspace.usage(workspace.staged_events()).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_session_transitions_reuse_user_join_partitioning(tight_spark, tmp_path):
    events = [
        delivery(i, event_name, "u") for i, event_name in enumerate(["a", None, "b"])
    ]
    source_dir = write_sources(
        tmp_path, product_events=events, product_users=[user("u", "a")]
    )
    user_events_df = Workspace(tight_spark, source_dir).user_events()
    transitions_df = sequences.session_transitions(
        user_events_df, "distinct_id", journeys.SESSION_GAP
    )
    post_join_plan, _ = get_executed_plan(transitions_df).split("SortMergeJoin")
    assert "Exchange" not in post_join_plan
    assert sorted(collect_rows(transitions_df)) == [("a", "b"), ("b", None)]


def test_erasure_searches_staged_events_once(spark, tmp_path):
    # The user IDs are synthetic.
    events = [
        delivery(1, sender="gone"),
        delivery(2, sender="stays"),
        delivery(3, sender=None),
    ]
    users = [user("gone", "a"), user("stays", "a")]
    updates = [change(1, users[0], deleted=True)]
    tables = {
        "product_events": events * 2,
        "product_users": users,
        "user_updates": updates * 2,
    }
    workspace = Workspace(spark, write_sources(tmp_path, **tables))
    builds.copy_raw_events(workspace)
    builds.ensure_daily_tables(workspace)
    with counting_scans() as get_scan_count:
        assert collect_rows(erasure.erase_deleted_users(workspace)) == [
            ("gone", "a", 2, 1, 1, 0)
        ]
    assert sorted(collect_rows(workspace.staged_events(), "uuid")) == [("2",), ("3",)]
    # Staged scans: search, rewrite, re-aggregate. Raw scans: count, find a first row, rewrite.
    assert (get_scan_count("stg_product_events"), get_scan_count("raw_events")) == (
        3,
        3,
    )


def test_each_subsequent_load_scans_source_once(tight_spark, tmp_path):
    events = [delivery(uuid) for uuid in ("moved", "flagged later")]
    events += [
        delivery("moved", sender="org-b", happened=None, extracted="2025-06-28")
    ] * 2
    events += [
        delivery("flagged later", extracted="2025-06-29", flagged=True),
        delivery("nameless", event=None, extracted="2025-06-30"),
        delivery("unsent", sender=None, extracted="2025-06-30"),
    ]
    source_dir = write_sources(tmp_path, product_events=events)
    with counting_scans() as get_scan_count:
        mart_df = incremental.org_daily_incremental(tight_spark, source_dir)
    assert_matches_definition(mart_df, source_dir, "fct_org_daily_activity")
    # One scan to find the latest extraction, three to stage the initial load, one per later load.
    assert get_scan_count("product_events.parquet") == 1 + 3 + 3


def test_history_of_reassigned_users_is_searched_once(
    spark, tight_spark, tmp_path, target
):
    # The user IDs are synthetic.
    senders = ["moves", "moves", "leaves", "joins", "stays", "org-a", None]
    events = [delivery(i, sender=sender) for i, sender in enumerate(senders)]
    events += [delivery("undated", event=None, sender="moves", happened=None)] * 2
    users = [user("moves", "a"), user("leaves", "c"), user("stays", "a")]
    updates = [change(1, user("moves", "b")), change(2, user("joins", "d"))] * 2
    updates += [change(3, users[1], deleted=True), change(4, user("idle", None))]
    tables = {"product_events": events, "product_users": users, "user_updates": updates}
    source_dir = write_sources(tmp_path, **tables)
    builds.ensure_daily_tables(Workspace(spark, source_dir, target_dir=target))
    workspace = Workspace(tight_spark, source_dir, target_dir=target)
    merge_user_changes(workspace)
    with counting_scans() as get_scan_count:
        incremental.refresh_daily_tables(workspace)
    merged_dir = write_merged_sources(
        source_dir, tmp_path / "merged", ["product_users"]
    )
    assert_matches_definition(
        workspace.daily_activity(), merged_dir, "fct_org_daily_activity"
    )
    # One scan finds the affected dates; two more over those dates detect hot keys and re-aggregate.
    assert get_scan_count("stg_product_events") == 3


def test_prefilter_keeps_rows_matching_any_table_without_duplicates(
    tight_spark, crowded_bitmaps
):
    key_columns = {
        name: nullif(col("id") % modulus, lit(3))
        for name, modulus in (("a", 400), ("b", 70))
    }
    df = tight_spark.range(900).withColumns(key_columns)
    key_dfs = [
        df.select(name).filter(f"{name} < 9 or {name} is null") for name in key_columns
    ]
    filtered_df = skew.prefilter_by_any_keys(df, [*key_dfs, df.select("id").limit(0)])
    assert_results_equal(
        collect_result(filtered_df.filter("a < 9 or b < 9")),
        collect_result(df.filter("a < 9 or b < 9")),
    )
    assert filtered_df.count() < df.count() / 2


def test_large_erasure_rewrites_each_table_in_one_pass(spark, tmp_path):
    # The user and event IDs are synthetic.
    event_ids = [sha256(bytes(i)).hexdigest() for i in range(2000)]
    events = [delivery(uuid, sender="gone") for uuid in event_ids]
    events += [
        delivery(uuid, sender=sender) for uuid, sender in (("a", "stays"), ("b", None))
    ]
    for uuid, sender in zip(event_ids, ("stays", None)):
        events += [
            delivery(uuid, sender=sender, happened=None, extracted="2025-06-19")
        ] * 2
    users = [user("gone", "a"), user("stays", "a")]
    updates = [change(1, users[0], deleted=True)]
    tables = {"product_events": events, "product_users": users, "user_updates": updates}
    workspace = Workspace(spark, write_sources(tmp_path, **tables))
    builds.copy_raw_events(workspace)
    builds.ensure_daily_tables(workspace)
    low_broadcast_threshold = setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "16k"
    )
    with low_broadcast_threshold, counting_scans() as get_scan_count:
        assert collect_rows(erasure.erase_deleted_users(workspace)) == [
            ("gone", "a", 2000, 2000, 1, 0)
        ]
    for table in (workspace.tables.raw_events, workspace.tables.staged_events):
        assert sorted(collect_rows(table.read(), "uuid")) == [("a",), ("b",)]
    assert (get_scan_count("stg_product_events"), get_scan_count("raw_events")) == (
        3,
        3,
    )
