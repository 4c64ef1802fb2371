"""Reconciliation, version audit and late-arrival reports for the raw deliveries behind the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, when

from orgpulse.functions.basics import first_match
from orgpulse.functions.events import EXTRACTED_AT, is_flagged
from orgpulse.functions.times import date_of
from orgpulse.models.staging import EVENT_VERSION_COLUMNS, drop_soft_deleted, with_org
from orgpulse.operators.ranking import with_running_total
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace


def reconcile_deliveries(
    deliveries: DataFrame, staged: DataFrame, users: DataFrame
) -> DataFrame:
    """Count raw rows by processing outcome for each extraction date.

    Raw rows and deduplicated staged rows are counted separately. Any row that is neither
    soft-deleted nor staged was superseded.
    """
    extraction_date = date_of(EXTRACTED_AT).alias("extraction_date")
    raw_counts = deliveries.groupBy(extraction_date).agg(
        count("*").alias("raw_rows"), count_if(is_flagged()).alias("flagged_rows")
    )
    staged_counts = (
        with_org(staged, users)
        .groupBy(extraction_date)
        .agg(count("*").alias("winners"), count("org_id").alias("mapped_events"))
    )
    return (
        raw_counts.join(staged_counts, "extraction_date", "left")
        .fillna(0)
        .select(
            "extraction_date",
            "raw_rows",
            "flagged_rows",
            (col("raw_rows") - col("flagged_rows") - col("winners")).alias(
                "superseded_rows"
            ),
            (col("winners") - col("mapped_events")).alias("unresolved_events"),
            "mapped_events",
        )
    )


def event_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconcile raw rows by extraction date as flagged, superseded, unresolved or mapped."""
    workspace = Workspace(spark, source_dir, **options)
    return reconcile_deliveries(
        workspace.deliveries(), workspace.staged_events(), workspace.users()
    )


def audit_event_versions(deliveries: DataFrame) -> DataFrame:
    """Return one row per event that has multiple deliveries or a soft-deleted one.

    A cheap count finds those few events, so versions and dates are counted only for that subset.
    """
    last_deleted_at, last_live_at = (
        F.max(when(condition, col(EXTRACTED_AT)))
        for condition in (is_flagged(), ~is_flagged())
    )
    outcome_rules = [
        (last_live_at.isNull(), "deleted"),
        (last_deleted_at > last_live_at, "survives_delete"),
    ]
    audited_events = materialize(
        deliveries.groupBy("uuid")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_flagged()).alias("flagged_deliveries"),
            first_match(outcome_rules, "kept").alias("outcome"),
        )
        .filter((col("deliveries") > 1) | (col("flagged_deliveries") > 0))
    )
    version_counts = (
        drop_soft_deleted(deliveries)
        .select(*EVENT_VERSION_COLUMNS)
        .distinct()
        .join(audited_events, "uuid", "semi")
        .groupBy("uuid")
        .agg(
            count("*").alias("versions"),
            count_distinct(date_of("timestamp")).alias("activity_dates"),
        )
    )
    return (
        audited_events.join(version_counts, "uuid", "left")
        .fillna(0)
        .select(
            "uuid",
            "deliveries",
            "flagged_deliveries",
            "versions",
            "activity_dates",
            "outcome",
        )
    )


def event_version_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List every redelivered or soft-deleted event with its staging outcome.

    ``survives_delete`` marks events that remain staged although their latest delivery is a delete.
    """
    return audit_event_versions(Workspace(spark, source_dir, **options).deliveries())


def count_by_arrival_lag(staged: DataFrame) -> DataFrame:
    """Count events by the lag in days from activity date to extraction, skipping undated events."""
    lag_counts = (
        staged.filter(col("activity_date").isNotNull())
        .groupBy(datediff(date_of(EXTRACTED_AT), "activity_date").alias("lag_days"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("activity_date").alias("activity_dates"),
        )
    )
    return with_running_total(lag_counts, [], ["lag_days"], col("event_count")).select(
        *lag_counts.columns,
        (col("running_total") / col("group_total")).alias("cumulative_share")
    )


def late_arrival_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile event arrival lag in days, which determines the lookback of refreshes.

    Lag is measured on the delivery kept by deduplication, and is negative when the sender's clock
    is ahead.
    """
    return count_by_arrival_lag(Workspace(spark, source_dir, **options).staged_events())
