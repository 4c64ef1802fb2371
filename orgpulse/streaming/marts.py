"""Streams that maintain the staged events and daily measures, including corrections."""

from pyspark.sql import DataFrame, SparkSession

from orgpulse.models.daily_activity import daily_measures
from orgpulse.models.staging import STAGED_COLUMNS
from orgpulse.plans.incremental import follow_changes, merge_deliveries
from orgpulse.streaming.runner import BatchId, TriggerConfig, run_stream
from orgpulse.workspace import Workspace


def stream_stg_product_events(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Upsert raw events into the staging table, replacing any versions they supersede."""
    workspace = Workspace(spark, source_dir, **options)
    staged_table = workspace.tables.staged_events
    run_stream(
        workspace,
        "staged_events",
        lambda batch_df, _: merge_deliveries(staged_table, batch_df),
        pace,
    )
    return staged_table.read().select(*STAGED_COLUMNS)


def stream_org_daily_activity(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Incrementally update the staged events and the core mart's daily measures.

    Distinct counts are not additive, so each batch recomputes the organization-days in which it
    changed a staged event, including a corrected event's previous date.
    """
    workspace = Workspace(spark, source_dir, **options)
    staged_table = workspace.tables.staged_events
    activity_table = workspace.tables.live_daily_activity

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        follow_changes(
            workspace,
            activity_table,
            daily_measures,
            merge_deliveries(staged_table, batch_df),
        )

    run_stream(workspace, "live_daily_activity", process_batch, pace)
    return activity_table.read()
