"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from orgpulse.catalog import discover_jobs
from orgpulse.models.staging import with_org
from orgpulse.plans.builds import ensure_daily_tables
from orgpulse.workspace import Workspace
from tests.support.compare import assert_matches_definition, collect_by_key
from tests.support.rows import create_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def foreign_spark(spark):
    """Return a session with no auto-broadcast or partition coalescing, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


def test_mart_uses_single_pruned_scan_and_no_python_udfs(
    spark, sample_sources, plan_of
):
    plan = plan_of(Workspace(spark, sample_sources).daily_activity())
    (read_schema,) = re.findall(r"ReadSchema: struct<uuid.*", plan)
    assert "properties" not in read_schema and "team_id" not in read_schema
    assert "PushedFilters: [IsNull(_airbyte_meta.changes)]" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicate_events_are_dropped_before_shuffle(spark, sample_sources, plan_of):
    plan = plan_of(Workspace(spark, sample_sources).staged_events())
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning(uuid")


def test_scorecards_prune_partitions_outside_their_window(
    spark, messy_sources, plan_of
):
    workspace = Workspace(spark, messy_sources)
    ensure_daily_tables(workspace)
    start_date_pattern = r"PartitionFilters: .*activity_date#\d+ >= ([\d-]+)"
    assert re.findall(start_date_pattern, plan_of(workspace.adoption())) == [
        "2025-05-31"
    ]
    assert re.findall(start_date_pattern, plan_of(workspace.readiness())) == [
        "2025-04-01"
    ]


@pytest.mark.parametrize("sender", ["org-hot", None])
def test_join_spreads_skewed_system_or_null_sender_across_partitions(
    foreign_spark, sender
):
    events_df = foreign_spark.range(8000).withColumn(
        "distinct_id", lit(sender).cast("string")
    )
    users_df = create_df(
        foreign_spark, "user_id string, organization_id string", [("u", "a")]
    )
    task_counts_df = (
        with_org(events_df, users_df, "id")
        .groupBy(spark_partition_id().alias("task"))
        .count()
    )
    rows_per_task = collect_by_key(task_counts_df, "task", "count").values()
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 2000


def test_join_spreads_skewed_user_across_partitions(foreign_spark):
    events_df = foreign_spark.range(8000).withColumn("distinct_id", lit("u"))
    users_df = create_df(
        foreign_spark, "user_id string, organization_id string", [("u", "a")]
    )
    mapped_df = with_org(events_df, users_df, "id").select(
        "org_id", spark_partition_id().alias("task")
    )
    task_counts = collect_by_key(
        mapped_df.groupBy("task", "org_id").count(), "task", "org_id", "count"
    )
    orgs, rows_per_task = zip(*task_counts.values(), strict=True)
    assert (
        set(orgs) == {"a"} and sum(rows_per_task) == 8000 and max(rows_per_task) < 3500
    )


@pytest.mark.parametrize(
    "name",
    [
        "event_feed_load",
        "fct_org_daily_activity",
        "org_daily_as_of_membership",
        "org_volume_anomalies",
        "stream_hourly_usage",
        "user_sessions",
    ],
)
def test_results_do_not_depend_on_session_config(foreign_spark, messy_sources, name):
    assert_matches_definition(
        discover_jobs()[name](foreign_spark, messy_sources), messy_sources, name
    )
