"""Approximate aggregations using fixed-size sketches, which merge without shuffling events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from orgpulse.functions.events import EXTRACTED_AT
from orgpulse.functions.times import date_of, month_start, week_start
from orgpulse.models.daily_activity import GRAIN
from orgpulse.plans.incremental import follow_changes
from orgpulse.workspace import Workspace

# 2^16 buckets give a standard error of 0.4%; a low-cardinality sketch takes only a few bytes.
USER_SKETCH_BITS = 16

ENGAGEMENT_PERCENTILES = [50, 90, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The count error is under 0.1% of a week's rows, so a 0.75% threshold reports every sender above 1%
# and none below 0.5%.
MAX_TRACKED_SENDERS = 4_096
HEAVY_HITTER_SHARE = 0.0075


def daily_user_sketches(mapped: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of senders for each organization-day."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("distinct_id"), USER_SKETCH_BITS)
    dated_events = mapped.filter(col("activity_date").isNotNull())
    return dated_events.groupBy(*GRAIN).agg(
        count("*").alias("event_count"), sketch.alias("users")
    )


def monthly_active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by month and organization. Monthly totals have a null ``org_id``."""
    org_month_keys = ["month_start", "org_id"]
    return (
        sketches.withColumn("month_start", month_start("activity_date"))
        .groupingSets([org_month_keys, ["month_start"]], *org_month_keys)
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
    )


def approx_active_users(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Store a sketch per organization-day and estimate monthly active users from the sketches.

    If the staged events table exists, only changed organization-days are recomputed.
    """
    workspace = Workspace(spark, source_dir, **options)
    sketch_table = workspace.tables.user_sketches
    if workspace.tables.staged_events.exists():
        follow_changes(workspace, sketch_table, daily_user_sketches)
    else:
        sketch_table.replace(daily_user_sketches(workspace.mapped_events()))
    return monthly_active_users(sketch_table.read())


def engagement_quantiles(org_days: DataFrame, main_accounts: DataFrame) -> DataFrame:
    """Estimate ``avg_events_per_user`` percentiles per month and segment with a quantile sketch."""
    fractions = [percent / 100 for percent in ENGAGEMENT_PERCENTILES]
    quantiles = percentile_approx("avg_events_per_user", fractions, QUANTILE_ACCURACY)
    percentile_map = map_from_arrays(lit(ENGAGEMENT_PERCENTILES), quantiles)
    return (
        org_days.filter(col("activity_date").isNotNull())
        .join(main_accounts, "org_id", "left")
        .groupBy(month_start("activity_date").alias("month_start"), "account_segment")
        .agg(count("*").alias("org_days"), percentile_map.alias("quantiles"))
        .select("*", explode("quantiles").alias("percentile", "events_per_user"))
        .select(
            "month_start",
            "account_segment",
            "percentile",
            "org_days",
            "events_per_user",
        )
    )


def approx_engagement_quantiles(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Estimate percentiles of daily events per user by month and customer segment."""
    workspace = Workspace(spark, source_dir, **options)
    return engagement_quantiles(workspace.org_days(), workspace.main_accounts())


def find_heavy_hitters(deliveries: DataFrame) -> DataFrame:
    """Find each week's top senders with a frequent-items sketch; only sketches are shuffled."""
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    sender_id = col("distinct_id")
    top_senders = call_function(
        "approx_top_k", sender_id, lit(max_heavy_hitters), lit(MAX_TRACKED_SENDERS)
    )
    return (
        deliveries.filter(sender_id.isNotNull())
        .groupBy(week_start(date_of(EXTRACTED_AT)).alias("week_start"))
        .agg(count("*").alias("week_rows"), top_senders.alias("top"))
        .select("*", inline("top").alias("distinct_id", "estimated_rows"))
        .filter(col("estimated_rows") > HEAVY_HITTER_SHARE * col("week_rows"))
        .select("week_start", "distinct_id", "week_rows", "estimated_rows")
    )


def approx_heavy_senders(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the raw feed's weekly heavy hitters, counting duplicate and soft-deleted rows."""
    return find_heavy_hitters(Workspace(spark, source_dir, **options).deliveries())
