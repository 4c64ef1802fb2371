"""Tests for which tables the scheduled entry points write and which they leave unchanged."""

from datetime import date

import pytest

from orgpulse.catalog import discover_jobs
from orgpulse.plans import runs
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_matches_definition,
    collect_by_key,
    collect_rows,
)
from tests.support.rows import user, write_sources
from tests.support.stops import stopping


@pytest.fixture(scope="module")
def built(spark, messy_sources):
    """Return a workspace populated by one daily run."""
    workspace = Workspace(spark, messy_sources)
    runs.daily_run(spark, messy_sources, target_dir=workspace.tables.folder)
    return workspace


def test_daily_run_is_idempotent(spark, messy_sources, built):
    report_df = runs.daily_run(spark, messy_sources, target_dir=built.tables.folder)
    assert_matches_definition(report_df, messy_sources, "daily_run")
    for table in (
        built.tables.users,
        built.tables.organizations,
        built.tables.daily_activity,
    ):
        assert_matches_definition(table.read(), messy_sources, table.name)


def test_daily_run_reports_failed_checks_without_aborting(spark, tmp_path):
    users = [user("twice", "a"), user("twice", "b"), user(None, "a")]
    report_df = runs.daily_run(spark, write_sources(tmp_path, product_users=users))
    assert collect_by_key(report_df, "model", "failed_checks") == {
        "stg_product_events": 0,
        "stg_users": 2,
        "dim_organizations": 0,
        "fct_org_daily_activity": 0,
    }


def test_weekly_run_does_not_modify_daily_tables(spark, messy_sources, built):
    daily_tables = (built.tables.staged_events, built.tables.daily_activity)
    versions = [table.version() for table in daily_tables]
    for _ in range(2):
        result_df = runs.weekly_run(
            spark, messy_sources, target_dir=built.tables.folder
        )
        assert_matches_definition(result_df, messy_sources, "weekly_run")
    positions = [
        position for (position,) in collect_rows(result_df, "readiness_position")
    ]
    assert positions == sorted(positions)
    assert [table.version() for table in daily_tables] == versions
    checks_df = built.tables.weekly_checks.read().drop("row_count")
    assert_matches_definition(checks_df, messy_sources, "dq_scorecard_report")


@pytest.mark.parametrize(
    "name",
    [
        "health_score_drivers",
        "late_arrival_profile",
        "reference_shortlist",
        "user_sessions",
    ],
)
def test_reports_read_materialized_models_instead_of_raw_events(
    spark, messy_sources, built, name
):
    report_df = discover_jobs()[name](
        spark, messy_sources, target_dir=built.tables.folder
    )
    assert not any("/product_events.parquet" in path for path in report_df.inputFiles())
    assert_matches_definition(report_df, messy_sources, name)


def test_interrupted_build_resumes_and_new_run_date_rebuilds_all_models(
    spark, messy_sources
):
    tables = Workspace(spark, messy_sources).tables

    def build_and_list_reused(**options):
        report_df = runs.resumable_build(
            spark, messy_sources, target_dir=tables.folder, **options
        )
        return [
            model
            for model, action in collect_rows(report_df, "model", "action")
            if action == "reused"
        ]

    with stopping("fct_org_daily_activity", version=1):
        build_and_list_reused()
    assert tables.daily_activity.unused_folders() and not tables.daily_activity.exists()

    assert build_and_list_reused() == ["stg_product_events"]
    assert tables.staged_events.version() == 1
    for table in (tables.daily_activity, tables.adoption, tables.readiness):
        assert_matches_definition(table.read(), messy_sources, table.name)
    assert len(build_and_list_reused()) == 4
    assert build_and_list_reused(today=date(2025, 7, 1)) == []
