"""Usage, adoption and co-occurrence reports for events and features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    when,
)

from orgpulse.functions.events import event_category
from orgpulse.functions.times import month_start
from orgpulse.models.daily_activity import GRAIN, is_in_open_window
from orgpulse.models.staging import with_org
from orgpulse.operators.cooccurrence import find_frequent_pairs
from orgpulse.operators.keys import join_null_safe
from orgpulse.periods import QUARTER_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

MIN_SHARED_USERS = 5


def catalog(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per event name, with its counts and its default and strict categories."""
    event_stats = (
        with_org(staged, users)
        .groupBy("event", "event_category")
        .agg(
            count("*").alias("event_count"),
            count_distinct("org_id").alias("org_count"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
    )
    strict_category = event_category(col("event"), strict=True)
    return event_stats.select(
        "event",
        "event_category",
        strict_category.alias("strict_category"),
        (strict_category != col("event_category")).alias("category_differs"),
        "event_count",
        "org_count",
        "first_date",
        "last_date",
    )


def event_catalog(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List every event name with its reach and category.

    ``category_differs`` flags names, such as ``email:sent``, that get their category only
    because an underscore in a pattern matches any character.
    """
    workspace = Workspace(spark, source_dir, **options)
    return catalog(workspace.staged_events(), workspace.users())


def rank_event_names(mapped: DataFrame) -> DataFrame:
    """Count and rank event names within each organization-day.

    Ranking runs over each day's distinct count values, which are few even with many event names.
    """
    event_counts = (
        mapped.filter(col("event").isNotNull())
        .groupBy(*GRAIN, "event")
        .agg(count("*").alias("event_count"))
    )
    bucket_keys = [*GRAIN, "event_count"]
    rank_window = Window.partitionBy(*GRAIN).orderBy(desc("event_count"))
    buckets = (
        event_counts.groupBy(*bucket_keys)
        .agg(count("*").alias("names"), F.max("event").alias("greatest_name"))
        .withColumn("event_rank", F.sum("names").over(rank_window) - col("names") + 1)
    )
    is_top = (col("event_rank") == 1) & (col("event") == col("greatest_name"))
    return join_null_safe(event_counts, buckets, bucket_keys).select(
        *event_counts.columns, "event_rank", is_top.alias("is_top_event")
    )


def org_daily_event_ranks(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the event frequency ranking that determines each organization-day's top event."""
    return rank_event_names(Workspace(spark, source_dir, **options).mapped_events())


def category_breakdown(mapped: DataFrame, main_accounts: DataFrame) -> DataFrame:
    """Roll up event, organization and sender counts to category, segment and month level.

    Each sender belongs to one organization, and each organization to one segment. Distinct counts
    can therefore be computed once per organization (by category and overall) and then summed.
    """
    org_month_keys = ["month_start", "org_id"]
    org_counts = (
        _with_month_start(mapped)
        .groupingSets(
            [[*org_month_keys, "event_category"], org_month_keys],
            *org_month_keys,
            "event_category",
        )
        .agg(count("*").alias("events"), count_distinct("distinct_id").alias("senders"))
    )
    group_level = col("group_level")
    rollup_levels = when(
        col("event_category").isNull(), lit(["segment", "month"])
    ).otherwise(lit(["category"]))
    segment = when(group_level != "month", coalesce("account_segment", lit("Unknown")))
    month_total = F.max("event_count").over(Window.partitionBy("month_start"))
    return (
        org_counts.join(main_accounts, "org_id", "left")
        .withColumn("group_level", explode(rollup_levels))
        .groupBy(
            group_level,
            "month_start",
            segment.alias("account_segment"),
            "event_category",
        )
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("org_count"),
            F.sum("senders").alias("sender_count"),
        )
        .withColumn("share_of_month", col("event_count") / month_total)
    )


def feature_breakdown(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return usage by month, segment and feature category, with segment and month subtotals."""
    workspace = Workspace(spark, source_dir, **options)
    return category_breakdown(workspace.mapped_events(), workspace.main_accounts())


def monthly_feature_adoption(mapped: DataFrame) -> DataFrame:
    """Return one row per month and AI feature, with new and returning organization counts."""
    month = col("month_start")
    feature = col("ai_feature_category")
    ai_sender_id = when(feature.isNotNull(), col("distinct_id"))
    org_counts = materialize(
        _with_month_start(mapped)
        .groupBy(month, feature, "org_id")
        .agg(count("*").alias("events"), count_distinct(ai_sender_id).alias("senders"))
    )
    active_orgs = org_counts.groupBy(month).agg(
        count_distinct("org_id").alias("active_orgs")
    )
    prev_active_month = lag(month).over(
        Window.partitionBy("org_id", feature).orderBy(month)
    )
    return (
        org_counts.filter(feature.isNotNull())
        .withColumn("last_used", prev_active_month)
        .groupBy(month, feature)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("senders").alias("sender_count"),
            count("*").alias("org_count"),
            count_if(col("last_used").isNull()).alias("new_org_count"),
            count_if(add_months("last_used", 1) == month).alias("returning_org_count"),
        )
        .join(active_orgs, "month_start")
        .withColumn("org_reach", col("org_count") / col("active_orgs"))
        .drop("active_orgs")
    )


def ai_feature_adoption(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each AI feature's monthly usage, reach among active organizations and new adopters."""
    return monthly_feature_adoption(
        Workspace(spark, source_dir, **options).mapped_events()
    )


def compute_affinities(
    user_events: DataFrame, min_users: int = MIN_SHARED_USERS
) -> DataFrame:
    """Compute Jaccard similarity and lift for event pairs sharing at least ``min_users`` users."""
    named_events = user_events.filter(col("event").isNotNull())
    user_items = materialize(
        named_events.select("distinct_id", "event").distinct().toDF("owner", "item")
    )
    total_users = user_items.agg(count_distinct("owner")).scalar()
    a, b, both = (
        col(f"users_{suffix}").cast("double") for suffix in ("a", "b", "both")
    )
    return (
        find_frequent_pairs(user_items, min_users)
        .toDF("event_a", "event_b", "users_a", "users_b", "users_both")
        .withColumns(
            {"jaccard": both / (a + b - both), "lift": both * total_users / (a * b)}
        )
    )


def feature_affinity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return pairs of event names with at least five users in common over the last 90 days.

    A ``lift`` above 1 means the pair shares more users than expected by chance.
    """
    workspace = Workspace(spark, source_dir, **options)
    return compute_affinities(
        workspace.user_events().filter(is_in_open_window(workspace.today, QUARTER_DAYS))
    )


def _with_month_start(mapped: DataFrame) -> DataFrame:
    dated_events = mapped.filter(col("activity_date").isNotNull())
    return dated_events.withColumn("month_start", month_start("activity_date"))
