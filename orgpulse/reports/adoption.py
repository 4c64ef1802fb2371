"""AI adoption score using measured engagement instead of the scorecard's assumed rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from orgpulse.functions import scores
from orgpulse.functions.basics import exact_ratio, round_decimal
from orgpulse.models.adoption import aggregate_ai_usage, score_adoption
from orgpulse.models.daily_activity import is_in_open_window
from orgpulse.periods import RECENT_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace


def ai_adoption_with_measured_engagement(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compare each organization's adoption score and tier with those using measured engagement.

    Engagement is the share of active users who used AI. Both counts follow the scorecard: they
    start 30 days before ``today`` and include system senders. The scorecard assumes 85% engagement.
    """
    workspace = Workspace(spark, source_dir, **options)
    recent_events = workspace.mapped_events().filter(
        is_in_open_window(workspace.today, RECENT_DAYS)
    )
    recent_events = materialize(
        recent_events.select("org_id", "distinct_id", "ai_feature_category")
    )
    active_users = recent_events.groupBy("org_id").agg(
        count_distinct("distinct_id").alias("active_users")
    )
    engagement_pct = exact_ratio(100 * col("unique_ai_users"), "active_users")
    measured_score = scores.unrounded_adoption_score(
        col("ai_tickets_pct"), col("distinct_ai_features"), engagement_pct
    )
    return workspace.with_context(
        score_adoption(aggregate_ai_usage(recent_events).join(active_users, "org_id"))
    ).select(
        "org_id",
        "org_name",
        col("current_arr").alias("arr"),
        "distinct_ai_features",
        "unique_ai_users",
        "ai_tickets_pct",
        "effective_adoption_score",
        "adoption_tier",
        "active_users",
        engagement_pct.alias("ai_engagement_pct"),
        round_decimal(measured_score, 1).alias("measured_adoption_score"),
        scores.adoption_tier(measured_score).alias("measured_adoption_tier"),
    )
