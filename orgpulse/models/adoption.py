"""AI adoption scorecard: the share of each organization's recent activity that uses AI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    grouping,
    lit,
    sort_array,
    when,
)

from orgpulse.functions import scores
from orgpulse.functions.basics import exact_ratio, round_decimal, sum_if


def aggregate_ai_usage(mapped: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count AI events, users and features, plus ``all_events``, per organization with AI usage.

    ``per`` lists additional grouping columns. Events are pre-aggregated by feature and,
    separately, by AI user, which distributes a large customer across many tasks.
    """
    key = ["org_id", *per]
    feature = col("ai_feature_category")
    feature_key = [*key, "ai_feature_category"]
    user_key = [*key, "ai_user"]
    partial_counts = (
        mapped.withColumn("ai_user", when(feature.isNotNull(), col("distinct_id")))
        .groupingSets([feature_key, user_key], *feature_key, "ai_user")
        .agg(
            count("*").alias("events"),
            (grouping("ai_user") == 1).alias("is_per_feature"),
        )
    )
    usage = partial_counts.groupBy(*key).agg(
        sum_if(col("is_per_feature"), "events").alias("all_events"),
        sum_if(feature.isNotNull(), "events").alias("ai_event_count"),
        count("ai_user").alias("unique_ai_users"),
        count(feature).alias("distinct_ai_features"),
        array_join(sort_array(collect_list(feature)), ", ").alias("ai_features_used"),
    )
    return usage.filter(col("ai_event_count") > 0)


def score_adoption(usage: DataFrame) -> DataFrame:
    """Add the AI event percentage, adoption score and adoption tier.

    The tier is based on the unrounded score. The score is not capped, so it can exceed 100 when
    many features are used.
    """
    ai_event_pct = exact_ratio(100 * col("ai_event_count"), "all_events")
    score = scores.unrounded_adoption_score(
        col("ai_tickets_pct"), col("distinct_ai_features")
    )
    return (
        usage.withColumn("ai_tickets_pct", ai_event_pct)
        .withColumn("effective_adoption_score", round_decimal(score, 1))
        .withColumn("adoption_tier", scores.adoption_tier(score))
    )


def build_adoption_scorecard(adoption: DataFrame) -> DataFrame:
    """Select the scorecard columns from adoption scores enriched with organization attributes."""
    return adoption.select(
        "org_id",
        "org_name",
        col("current_arr").alias("arr"),
        "distinct_ai_features",
        "ai_event_count",
        "unique_ai_users",
        "ai_tickets_pct",
        "ai_features_used",
        lit(1).alias("is_ai_adopter"),
        "effective_adoption_score",
        "adoption_tier",
        "_loaded_at",
    )
