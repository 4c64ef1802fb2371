"""AI feature recommendations for each organization, based on peer usage.

Peers are organizations with the same most-used feature (``favourite``). A feature's score is its
adoption rate among peers, smoothed towards the global rate when the peer group is small. No
pairwise comparison of organizations or features is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
)

from orgpulse.functions.events import AI_PREFIX
from orgpulse.operators.keys import join_null_safe, top_n_per_key
from orgpulse.operators.ranking import with_row_number
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

NUM_RECOMMENDATIONS = 3
# Prior strength: a feature's global adoption rate carries the weight of this many peers.
PRIOR_PEER_COUNT = 10


def aggregate_feature_usage(mapped_events: DataFrame) -> DataFrame:
    """Count ``events`` per organization and first-party AI feature."""
    return (
        mapped_events.filter(col("event").startswith(AI_PREFIX))
        .groupBy("org_id", col("ai_feature_category").alias("ai_feature"))
        .agg(F.count("*").alias("events"))
    )


def recommend(usage: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top ``count`` unused features for each organization.

    For an organization that uses ``n`` features, these fall within the top ``n + count`` of its
    peer group's ranking or the global ranking, so only those ranks are joined.
    """
    usage = materialize(usage)
    most_used = min_by("ai_feature", struct(-col("events"), "ai_feature"))
    orgs = usage.groupBy("org_id").agg(
        most_used.alias("favourite"), F.count("*").alias("used")
    )
    lookup_keys = orgs.withColumn(
        "chart", explode(array("favourite", lit(None)))
    ).withColumn("place", explode(sequence(lit(1), col("used") + count)))
    candidates = (
        join_null_safe(
            lookup_keys, _build_feature_rankings(usage, orgs), ["chart", "place"]
        )
        .join(usage, ["org_id", "ai_feature"], "anti")
        .groupBy("org_id", "favourite", "ai_feature")
        .agg(F.max("votes").alias("votes"))
    )
    sort_order = [desc("votes"), "ai_feature"]
    peer_counts = orgs.groupBy("favourite").agg(F.count("*").alias("peers"))
    score = col("votes") / (col("peers") + PRIOR_PEER_COUNT)
    return (
        top_n_per_key(candidates, ["org_id"], sort_order, count, "suggestion_rank")
        .join(peer_counts, "favourite")
        .select("org_id", "suggestion_rank", "ai_feature", score.alias("score"))
    )


def ai_feature_recommendations(
    spark: SparkSession, source_dir: str, count: int = NUM_RECOMMENDATIONS, **options
) -> DataFrame:
    """Return this month's recommendations of unused AI features for each organization using AI.

    Only events from before the current month are used, so results stay stable during the month.
    """
    workspace = Workspace(spark, source_dir, **options)
    history = workspace.mapped_events().filter(
        col("activity_date") < workspace.today.replace(day=1)
    )
    return recommend(aggregate_feature_usage(history), count)


def _build_feature_rankings(usage: DataFrame, orgs: DataFrame) -> DataFrame:
    """Rank features by ``votes`` within each peer group (``chart``) and globally (null ``chart``).

    The global ranking holds the prior votes, which a feature gets even if no peer uses it.
    """
    org_count = orgs.agg(F.count("*")).scalar()
    prior_votes = (
        usage.groupBy("ai_feature")
        .agg(F.count("*").alias("users"))
        .select(
            "ai_feature", (PRIOR_PEER_COUNT * col("users") / org_count).alias("votes")
        )
    )
    peer_votes = (
        usage.join(orgs, "org_id")
        .groupBy(col("favourite").alias("chart"), "ai_feature")
        .agg(F.count("*").alias("users"))
        .join(prior_votes, "ai_feature")
        .select("chart", "ai_feature", (col("users") + col("votes")).alias("votes"))
    )
    all_votes = peer_votes.unionByName(prior_votes, allowMissingColumns=True)
    return with_row_number(
        all_votes, "place", [desc("votes"), "ai_feature"], group=["chart"]
    )
