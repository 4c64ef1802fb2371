"""Incrementally refresh the whole warehouse in one call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orgpulse.plans import builds, directories, feed, incremental, runs
from orgpulse.workspace import Workspace

_MART_TOTALS = ["mart_rows", "event_count", "user_days"]


def warehouse_catch_up(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Ingest user changes, account changes and new events, then refresh and validate every model.

    The mart is re-aggregated only where events have changed or users have changed organization,
    and its account columns are updated only where stale. The job is idempotent and safe to rerun
    after an interruption. Returns each organization's mart totals joined with its two scorecards.
    The daily tables are built first if this is a new target.
    """
    work = Workspace(spark, source_dir, **options)
    builds.ensure_daily_tables(work)
    directories.merge_user_changes(work)
    directories.merge_account_changes(work)
    feed.load_new_feed_files(work)
    incremental.refresh_daily_tables(work)
    directories.refresh_account_columns(
        work.tables.daily_activity, work.main_accounts()
    )
    runs.check_daily_tables(work)
    runs.refresh_scorecards(work)
    return _summarize_table_state(work)


def _summarize_table_state(work: Workspace) -> DataFrame:
    totals = (
        work.daily_activity()
        .groupBy("org_id")
        .agg(
            count("*").alias("mart_rows"),
            F.sum("total_event_count").alias("event_count"),
            F.sum("unique_user_count").alias("user_days"),
            F.max("current_arr").alias("arr"),
        )
    )
    readiness = work.tables.readiness.read().select(
        "org_id", "health_score", "reference_readiness_score", "retention_risk"
    )
    adoption = work.tables.adoption.read().select(
        "org_id",
        "ai_tickets_pct",
        "effective_adoption_score",
        "adoption_tier",
        col("_loaded_at").alias("adoption_loaded_at"),
    )
    joined = totals.join(readiness, "org_id", "full").join(adoption, "org_id", "full")
    return joined.fillna(0, _MART_TOTALS)
