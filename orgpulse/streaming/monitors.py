"""Streams that monitor raw events for data quality issues and customer inactivity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    extract,
    greatest,
    lead,
    lit,
)

from orgpulse.functions.basics import sum_if
from orgpulse.functions.events import EXTRACTED_AT, is_flagged
from orgpulse.functions.times import date_of, hour_start, interval, timestamp_literal
from orgpulse.models.staging import drop_soft_deleted, with_org
from orgpulse.operators.sequences import with_session_start
from orgpulse.periods import days_after, midnight
from orgpulse.streaming.runner import BatchId, TriggerConfig, add_counts, run_stream
from orgpulse.workspace import Workspace

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
INACTIVITY_THRESHOLD = timedelta(days=7)


def sync_quality(raw_events: DataFrame, users: DataFrame) -> DataFrame:
    """Count raw rows per sync hour, in total and for each data quality issue."""
    event_time = col("timestamp")
    extracted_at = col(EXTRACTED_AT)
    issue_conditions = {
        "flagged_rows": is_flagged(),
        "null_event_rows": col("event").isNull(),
        "null_time_rows": event_time.isNull(),
        "late_rows": extracted_at - event_time > interval(LATE_ARRIVAL_THRESHOLD),
        "future_rows": event_time > extracted_at,
    }
    sender_counts = raw_events.groupBy(
        hour_start(extracted_at).alias("sync_hour"), "distinct_id"
    ).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    return (
        with_org(sender_counts, users, spread_by="sync_hour")
        .groupBy("sync_hour")
        .agg(
            *(F.sum(name).alias(name) for name in ["row_count", *issue_conditions]),
            sum_if(col("org_id").isNull(), "row_count").alias("unresolved_rows"),
        )
    )


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Count nulls, soft deletes, late or future-dated rows and unknown senders per sync hour."""
    workspace = Workspace(spark, source_dir, **options)
    quality_table = workspace.tables.sync_quality

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not batch_id.is_in(quality_table):
            add_counts(
                quality_table,
                sync_quality(batch_df, workspace.users()),
                batch_id.notes(),
            )

    run_stream(workspace, "sync_quality", process_batch, pace)
    return quality_table.read()


def daily_spans(raw_events: DataFrame, users: DataFrame, start_date: date) -> DataFrame:
    """Return the first and last event time per sender and day, with the sender's organization."""
    event_time = col("timestamp")
    sender_days = (
        drop_soft_deleted(raw_events)
        .filter(event_time >= timestamp_literal(midnight(start_date)))
        .groupBy("distinct_id", date_of(event_time).alias("day"))
        .agg(F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at"))
    )
    mapped_df = with_org(sender_days, users, spread_by="day").filter(
        col("org_id").isNotNull()
    )
    return mapped_df.select("org_id", "first_at", "last_at")


def merge_spans(spans: DataFrame, today: date) -> DataFrame:
    """Merge each organization's activity spans unless an inactivity gap separates them.

    Days after ``today`` are not monitored yet, so each stays a separate span until it is reached.
    """
    span_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    daily_df = (
        spans.groupBy("org_id", date_of("first_at").alias("day"))
        .agg(*span_bounds)
        .withColumn("watched_from", greatest("day", lit(today)))
    )
    key = ["org_id", "watched_from"]
    merged_df = (
        with_session_start(daily_df, key, INACTIVITY_THRESHOLD)
        .groupBy(*key, "session_start")
        .agg(*span_bounds)
    )
    return merged_df.select("org_id", "first_at", "last_at")


def find_inactivity_gaps(spans: DataFrame, today: date) -> DataFrame:
    """Find gaps over the threshold between merged spans, or from the last to the end of today."""
    end = timestamp_literal(midnight(days_after(today, 1)))
    resumed_at = lead("first_at").over(Window.partitionBy("org_id").orderBy("first_at"))
    gap_duration = coalesce("resumed_at", end) - col("silent_since")
    return (
        spans.filter(col("first_at") < end)
        .select(
            "org_id",
            col("last_at").alias("silent_since"),
            resumed_at.alias("resumed_at"),
        )
        .filter(gap_duration > interval(INACTIVITY_THRESHOLD))
        .withColumn("silent_days", extract(lit("DAY"), gap_duration).cast("long"))
    )


def stream_org_silence_alerts(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Maintain a table of the periods in which an organization was inactive for over a week.

    The stream covers the start of the history through the end of ``today``, so it must be
    restarted daily. Every unflagged raw event counts as activity. The only state is the merged
    activity spans, a few rows per organization, and a late event can still shorten, split or
    retract an alert.
    """
    workspace = Workspace(spark, source_dir, **options)
    spans_table = workspace.tables.active_spans
    alerts_table = workspace.tables.silence_alerts
    as_of = {"today": workspace.today.isoformat()}

    def refresh_alerts() -> None:
        alerts_table.replace(
            find_inactivity_gaps(spans_table.read(), workspace.today), notes=as_of
        )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        new_spans = daily_spans(batch_df, workspace.users(), workspace.history_start)
        all_spans = (
            new_spans.unionByName(spans_table.read())
            if spans_table.exists()
            else new_spans
        )
        spans_table.replace(merge_spans(all_spans, workspace.today))
        refresh_alerts()

    run_stream(workspace, "silence_alerts", process_batch, pace)
    # Inactivity gaps keep growing on days with no new data.
    if alerts_table.notes() != as_of:
        refresh_alerts()
    return alerts_table.read()
