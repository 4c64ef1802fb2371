"""Core mart: one row per organization and day. Events with no timestamp share a null date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from orgpulse.functions.basics import exact_ratio, sum_if
from orgpulse.functions.events import CATEGORIES, OTHER, in_category
from orgpulse.operators.repeated_keys import apply_with_skew_handling
from orgpulse.operators.skew import repartition_by_key
from orgpulse.periods import days_before

GRAIN = ("org_id", "activity_date")
# Categories with a dedicated count column; the remainder of the daily total is "Other".
CATEGORY_COUNTS = {
    name: f"{prefix}_events" for name, prefix in CATEGORIES.items() if name != OTHER
}
BASIC_COUNTS = (
    "total_event_count",
    "unique_user_count",
    "avg_events_per_user",
    *CATEGORY_COUNTS.values(),
)
MEASURES = (
    "total_event_count",
    "unique_user_count",
    "distinct_event_types",
    "distinct_feature_categories",
    "top_event_type",
    "top_event_count",
    "avg_events_per_user",
    *CATEGORY_COUNTS.values(),
    "feature_categories_used",
)
ACCOUNT_CONTEXT = (
    "salesforce_account_name",
    "industry",
    "account_segment",
    "seat_tier",
    "current_arr",
    "annualrevenue",
    "is_paying_customer",
)
MART_COLUMNS = (
    "org_id",
    "org_name",
    "org_domain",
    "org_created_date",
    "activity_date",
    *MEASURES,
    *ACCOUNT_CONTEXT,
    "_loaded_at",
)


def is_in_open_window(today: date, days: int) -> Column:
    """Match the scorecard window: from ``days`` before today onwards, including future dates."""
    return col("activity_date") >= days_before(today, days)


def is_in_closed_window(today: date, days: int) -> Column:
    """Match activity dates from ``days`` before today through today, inclusive."""
    return col("activity_date").between(days_before(today, days), today)


def daily_measures(mapped: DataFrame) -> DataFrame:
    """Compute all usage measures per organization-day in one pass over the mapped events.

    Events are pre-aggregated by name and, separately, by sender. This distributes a hot key across
    many tasks and reduces the distinct counts and the top event to simple aggregates.
    """
    # Unlike grouping sets, this needs no shuffle if the input is partitioned by organization-day.
    per_name = col("per_name")
    event_columns = [
        when(per_name, col(c)).alias(c) for c in ("event_category", "event")
    ]
    sender = when(~per_name, col("distinct_id")).alias("distinct_id")
    partial_counts = (
        mapped.withColumn("per_name", explode(lit([True, False])))
        .groupBy(*GRAIN, *event_columns, sender)
        .agg(count("*").alias("events"))
    )
    # Per-name rows have a category and a null sender; per-sender rows have no category or name.
    count_columns = {
        category: f"{prefix}_events" for category, prefix in CATEGORIES.items()
    }
    org_days = partial_counts.groupBy(*GRAIN).agg(
        sum_if(col("event_category").isNotNull(), "events").alias("total_event_count"),
        count("distinct_id").alias("unique_user_count"),
        count("event").alias("distinct_event_types"),
        F.max(when(col("event").isNotNull(), struct("events", "event"))).alias("top"),
        *(
            sum_if(in_category(c), "events").alias(name)
            for c, name in count_columns.items()
        ),
    )
    used_categories = [
        when(col(name) > 0, c) for c, name in sorted(count_columns.items())
    ]
    return org_days.withColumns(
        {
            "distinct_feature_categories": sum(
                c.isNotNull().cast("long") for c in used_categories
            ),
            "feature_categories_used": concat_ws(", ", *used_categories),
            "top_event_type": col("top.event"),
            "top_event_count": col("top.events"),
            "avg_events_per_user": _events_per_user(),
        }
    ).select(*GRAIN, *MEASURES)


def skew_aware_daily_measures(mapped: DataFrame) -> DataFrame:
    """Compute ``daily_measures`` in one shuffle for all but hot keys. Costs an extra pass."""

    def repartition_and_aggregate(events: DataFrame) -> DataFrame:
        return daily_measures(
            repartition_by_key(events, GRAIN, ["distinct_id", "event"])
        )

    return apply_with_skew_handling(
        mapped, GRAIN, repartition_and_aggregate, daily_measures
    )


def compute_daily_counts(mapped: DataFrame) -> DataFrame:
    """Compute only the basic counts per organization-day. Spark prunes unused aggregates."""
    counts = mapped.groupBy(*GRAIN).agg(
        count("*").alias("total_event_count"),
        count_distinct("distinct_id").alias("unique_user_count"),
        *(count_if(in_category(c)).alias(name) for c, name in CATEGORY_COUNTS.items()),
    )
    return counts.withColumn("avg_events_per_user", _events_per_user())


def _events_per_user() -> Column:
    return exact_ratio("total_event_count", "unique_user_count")
