"""Organization membership reports: seat usage and the effect of membership changes on activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    struct,
    when,
)

from orgpulse.functions.basics import sum_if
from orgpulse.functions.events import is_system_sender, is_user_level
from orgpulse.functions.times import date_of
from orgpulse.models.change_logs import apply_changes, get_current_rows
from orgpulse.models.daily_activity import GRAIN, is_in_open_window
from orgpulse.models.staging import stage_users, with_org
from orgpulse.operators.sequences import count_events_as_of
from orgpulse.periods import RECENT_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace


def seat_usage(staged_events: DataFrame, users: DataFrame, today: date) -> DataFrame:
    """Count each organization's users by recent activity and deactivation status."""
    recent = staged_events.filter(
        is_user_level() & is_in_open_window(today, RECENT_DAYS)
    )
    is_active = col("distinct_id").isNotNull()
    is_deactivated = col("is_deactivated").eqNullSafe(True)
    return (
        users.filter(col("organization_id").isNotNull())
        .join(
            recent.select("distinct_id").distinct(),
            col("id") == col("distinct_id"),
            "left",
        )
        .groupBy(col("organization_id").alias("org_id"))
        .agg(
            count("*").alias("seats"),
            count_if(is_deactivated).alias("deactivated_seats"),
            count_if(is_active).alias("active_seats"),
            count_if(~is_active & ~is_deactivated).alias("idle_seats"),
            count_if(is_active & is_deactivated).alias("deactivated_but_active"),
        )
        .withColumn("seat_utilisation", col("active_seats") / col("seats"))
    )


def org_seat_usage(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each organization's active (last 30 days), idle and deactivated seats."""
    workspace = Workspace(spark, source_dir, **options)
    return seat_usage(
        workspace.staged_events(), workspace.user_directory(), workspace.today
    )


def compute_restatement(
    staged_events: DataFrame, old_users: DataFrame, new_users: DataFrame
) -> DataFrame:
    """Return the organization-days whose counts differ between two user directories.

    Events are aggregated once by sender and day, then attributed using each directory.
    """
    daily_counts = staged_events.groupBy("distinct_id", "activity_date").agg(
        count("*").alias("events")
    )
    is_old = col("side") == 0
    is_new = col("side") == 1
    return (
        materialize(daily_counts)
        .transform(with_org, old_users, "activity_date", "old_org")
        .transform(with_org, new_users, "activity_date", "new_org")
        .select("*", posexplode(array("old_org", "new_org")).alias("side", "org_id"))
        .filter(col("org_id").isNotNull())
        .groupBy(*GRAIN)
        .agg(
            sum_if(is_old, "events").alias("old_event_count"),
            sum_if(is_new, "events").alias("new_event_count"),
            count_if(is_old).alias("old_user_count"),
            count_if(is_new).alias("new_user_count"),
        )
        .withColumn("event_delta", col("new_event_count") - col("old_event_count"))
        .filter(
            (col("event_delta") != 0) | (col("old_user_count") != col("new_user_count"))
        )
    )


def org_daily_restatement(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the organization-days whose counts change after merging the user change log.

    The mart attributes all history using the current directory, so moving a user to another
    organization also reattributes their past events.
    """
    workspace = Workspace(spark, source_dir, **options)
    snapshot = workspace.sources.read("product_users")
    merged = get_current_rows(
        apply_changes(snapshot, workspace.sources.read("user_updates"))
    )
    return compute_restatement(
        workspace.staged_events(), stage_users(snapshot), stage_users(merged)
    )


def activity_as_of(
    staged_events: DataFrame, initial_users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count daily activity by membership at event time; ``initial_users`` predates ``updates``."""
    new_org_id = when(~col("is_deleted"), col("organization_id")).alias("org_id")
    changes = updates.filter(~is_system_sender(col("id"))).select(
        col("id").alias("distinct_id"),
        struct("changed_at", "change_id", new_org_id).alias("change"),
    )
    sender = col("distinct_id")
    change = col("change")
    initial_org = col("first_org")
    return (
        count_events_as_of(
            staged_events,
            changes,
            "distinct_id",
            is_system_sender(sender) | sender.isNull(),
        )
        .transform(with_org, initial_users, output="first_org")
        .withColumn("activity_date", date_of("timestamp"))
        .withColumn(
            "org_id", when(change.isNull(), initial_org).otherwise(change["org_id"])
        )
        .filter(col("org_id").isNotNull())
        .groupBy(*GRAIN)
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct("distinct_id").alias("unique_user_count"),
            sum_if(~initial_org.eqNullSafe(col("org_id")), "events").alias(
                "reattributed_events"
            ),
        )
    )


def org_daily_as_of_membership(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report daily activity by the organization each user belonged to at event time.

    ``reattributed_events`` counts events the directory snapshot alone would attribute differently.
    """
    workspace = Workspace(spark, source_dir, **options)
    initial_users = stage_users(workspace.sources.read("product_users"))
    return activity_as_of(
        workspace.staged_events(), initial_users, workspace.sources.read("user_updates")
    )
