"""Streams for live usage dashboards.

Events are never retracted: exact duplicates count once, but a correction counts as a new event.
Duplicates share a timestamp, so each batch is deduplicated only against its own date partitions.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, left, length

from orgpulse.functions import events as rules
from orgpulse.functions.times import date_of, hour_start
from orgpulse.models.staging import (
    EVENT_VERSION_COLUMNS,
    classify_events,
    drop_soft_deleted,
    map_events,
)
from orgpulse.operators.sequences import with_followed_within
from orgpulse.streaming.runner import BatchId, TriggerConfig, add_counts, run_stream
from orgpulse.workspace import Workspace

ACCEPTANCE_WINDOW = timedelta(minutes=10)


def distinct_timed_events(raw_events: DataFrame) -> DataFrame:
    """Return distinct event versions, excluding soft deletes and null timestamps."""
    valid_df = drop_soft_deleted(raw_events).filter(col("timestamp").isNotNull())
    return (
        valid_df.select(*EVENT_VERSION_COLUMNS)
        .distinct()
        .withColumn("activity_date", date_of("timestamp"))
    )


def hourly_usage(mapped_events: DataFrame) -> DataFrame:
    """Count total and system events per organization, hour and category."""
    hour = hour_start("timestamp").alias("hour_start")
    return mapped_events.groupBy("org_id", "activity_date", hour, "event_category").agg(
        count("*").alias("event_count"),
        count_if(~rules.is_user_level()).alias("system_events"),
    )


def stream_hourly_usage(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Maintain hourly event counts per organization and feature category."""
    workspace = Workspace(spark, source_dir, **options)
    state_table = workspace.tables.seen_events
    usage_table = workspace.tables.hourly_usage

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        state_table.insert_missing(distinct_timed_events(batch_df))
        processed_version = usage_table.notes().get("source_version", 0)
        new_events = map_events(
            classify_events(state_table.read_added_since(processed_version)),
            workspace.users(),
        )
        notes = {"source_version": state_table.version()}
        add_counts(
            usage_table,
            hourly_usage(new_events),
            notes,
            state_table.dates_changed_since(processed_version),
        )

    run_stream(workspace, "hourly_usage", process_batch, pace)
    return usage_table.read().select(
        "hour_start", "org_id", "event_category", "event_count", "system_events"
    )


def acceptance_rates(events: DataFrame) -> DataFrame:
    """Compute the share of suggestions their user accepted within the window, by day and feature."""
    event_name = col("event")

    def with_feature(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumn(
            "ai_feature", left(event_name, length(event_name) - len(suffix))
        )

    matched_df = with_followed_within(
        with_feature(
            events.filter(rules.is_suggestion(event_name)), rules.SUGGESTED_SUFFIX
        ),
        with_feature(
            events.filter(rules.is_acceptance(event_name)), rules.ACCEPTED_SUFFIX
        ),
        ["distinct_id", "ai_feature"],
        ACCEPTANCE_WINDOW,
        "accepted",
    )
    counts = matched_df.groupBy("activity_date", "ai_feature").agg(
        count("*").alias("suggestions"),
        count_if("accepted").alias("accepted_suggestions"),
    )
    rate = col("accepted_suggestions") / col("suggestions")
    return counts.withColumn("acceptance_rate", rate)


def stream_ai_acceptance(
    spark: SparkSession,
    source_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    **options
) -> DataFrame:
    """Maintain the daily acceptance rate of each AI feature, handling out-of-order events.

    An acceptance just after midnight can match a suggestion from the previous day. Each batch
    therefore recomputes its own dates and the day before each, reading one extra day ahead.
    """
    workspace = Workspace(spark, source_dir, **options)
    state_table = workspace.tables.seen_ai_events
    rates_table = workspace.tables.ai_acceptance
    event_name = col("event")
    activity_date = col("activity_date").cast("string")
    is_user_event = ~rules.is_system_sender(col("distinct_id"))
    is_relevant = is_user_event & (
        rules.is_suggestion(event_name) | rules.is_acceptance(event_name)
    )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        state_table.insert_missing(distinct_timed_events(batch_df.filter(is_relevant)))
        changed_dates = state_table.dates_changed_since(
            rates_table.notes().get("source_version", 0)
        )
        stale_dates = changed_dates | _shift_dates(changed_dates, -1)
        is_stale = activity_date.isin(sorted(stale_dates))
        rates_df = acceptance_rates(
            state_table.read(stale_dates | _shift_dates(stale_dates, 1))
        ).filter(is_stale)
        if rates_table.exists():
            rates_df = rates_df.unionByName(rates_table.read().filter(~is_stale))
        rates_table.replace(rates_df, notes={"source_version": state_table.version()})

    run_stream(workspace, "ai_acceptance", process_batch, pace)
    return rates_table.read()


def _shift_dates(dates: Iterable[str], days: int) -> set[str]:
    """Shift ISO dates by ``days``, dropping out-of-range results caused by incorrect clocks."""
    ordinals = (date.fromisoformat(iso_date).toordinal() + days for iso_date in dates)
    return {
        date.fromordinal(n).isoformat()
        for n in ordinals
        if 1 <= n <= date.max.toordinal()
    }
