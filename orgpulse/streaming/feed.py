"""Streaming ingestion of landed JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from orgpulse.plans.feed import store_new_lines
from orgpulse.sources.feed import LOADED
from orgpulse.streaming.runner import BatchId, TriggerConfig, run_stream
from orgpulse.workspace import Workspace


def summarize_feed(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count stored lines and distinct events per file and status."""
    loaded_df = events.select("file_name", lit(LOADED).alias("status"), "uuid")
    rejected_df = quarantine.select("file_name", col("reason").alias("status"))
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name", "status")
        .agg(
            count("*").alias("line_count"),
            count_distinct("uuid").alias("distinct_events"),
        )
    )


def stream_feed_load(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Ingest each landed line exactly once, as a raw event or into quarantine, and summarize both.

    Lines already ingested are skipped, so the stream can run after the batch loader on the same
    target, or restart with a new checkpoint.
    """
    workspace = Workspace(spark, source_dir, **options)
    events_table = workspace.tables.feed_events
    quarantine_table = workspace.tables.feed_quarantine

    def process_batch(lines: DataFrame, _: BatchId) -> None:
        store_new_lines(workspace, lines)

    run_stream(
        workspace,
        "feed_load",
        process_batch,
        pace,
        source="event_feed_lines",
        columns=["*"],
    )
    return summarize_feed(events_table.read(), quarantine_table.read())
