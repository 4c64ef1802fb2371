"""User journey reports: sessions, the AI reply funnel, and paths that lead to AI usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from orgpulse.functions.basics import first_match, sum_if
from orgpulse.functions.events import AI, CATEGORIES, event_category, in_category
from orgpulse.operators.absorption import compute_success_probability
from orgpulse.operators.sequences import (
    funnel_depth,
    aggregate_session_slots,
    session_transitions,
    with_slot,
)
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

SESSION_GAP = timedelta(minutes=30)
FUNNEL_WINDOW = timedelta(minutes=30)
# Ordered funnel steps, each mapped to the output column that counts the users who reach it.
FUNNEL_STEPS = {
    "issue:viewed": "viewed_users",
    "ai_reply:suggested": "suggested_users",
    "ai_reply:accepted": "accepted_users",
    "issue:resolved": "resolved_users",
}


def sessionize(user_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap`` starts a new session."""
    user_keys = ["distinct_id", "org_id"]
    category_bit = first_match(
        [(in_category(c), 1 << n) for n, c in enumerate(CATEGORIES)], 0
    )
    slot_aggs = [
        count("*").alias("events"),
        F.sum("is_ai_event").alias("ai_events"),
        bit_or(category_bit).alias("categories"),
        min_by("event", struct("timestamp", "uuid")).alias("first_event"),
    ]
    return (
        aggregate_session_slots(with_slot(user_events, gap), user_keys, gap, slot_aggs)
        .groupBy(*user_keys, "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("ai_events").alias("ai_events"),
            bit_count(bit_or("categories")).cast("long").alias("category_count"),
            min_by("first_event", "slot").alias("entry_event"),
        )
        .select(
            "distinct_id",
            "session_start",
            "session_end",
            "org_id",
            "event_count",
            "ai_events",
            "category_count",
            "entry_event",
        )
    )


def user_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each user's sessions, split on inactivity gaps of more than 30 minutes."""
    return sessionize(Workspace(spark, source_dir, **options).user_events())


def reply_funnel(user_events: DataFrame) -> DataFrame:
    """Count the users who reached each funnel step, per organization."""
    user_depths = funnel_depth(
        user_events, ["org_id", "distinct_id"], list(FUNNEL_STEPS), FUNNEL_WINDOW
    )
    step_counts = [
        count_if(col("depth") >= depth).alias(name)
        for depth, name in enumerate(FUNNEL_STEPS.values(), start=1)
    ]
    conversion = col("resolved_users") / col("viewed_users")
    return (
        user_depths.groupBy("org_id")
        .agg(*step_counts)
        .withColumn("conversion", conversion)
    )


def ai_reply_funnel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each organization's funnel from viewing an issue to resolving it with an AI reply.

    Users must view, get a suggestion, accept and resolve in that order within 30 minutes.
    """
    return reply_funnel(Workspace(spark, source_dir, **options).user_events())


def compute_ai_path_probabilities(user_events: DataFrame) -> DataFrame:
    """Compute each event's probability of leading to immediate or eventual AI usage, or to an exit.

    Sessions are modeled as a Markov chain over event names, with AI events and session end as
    absorbing states.
    """
    next_event = col("next_event")
    reaches_ai = col("succeeded")
    transitions = materialize(
        session_transitions(user_events, "distinct_id", SESSION_GAP)
        .groupBy(col("event").alias("state"), next_event)
        .agg(count("*").alias("times"))
        .filter(event_category(col("state")) != AI)
        .withColumn("succeeded", event_category(next_event) == AI)
        .withColumn("next_state", when(~reaches_ai, next_event))
    )
    state_stats = transitions.groupBy("state").agg(
        F.sum("times").alias("occurrences"),
        (sum_if(reaches_ai, "times") / F.sum("times")).alias("direct_share"),
        (sum_if(next_event.isNull(), "times") / F.sum("times")).alias("exit_share"),
    )
    clamped_probability = greatest(
        "direct_share", least("success", 1 - col("exit_share"))
    )
    return state_stats.join(compute_success_probability(transitions), "state").select(
        col("state").alias("event"),
        "occurrences",
        "direct_share",
        "exit_share",
        clamped_probability.alias("ai_probability"),
    )


def ai_path_probability(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each event's probability of leading to AI usage by any path within the session."""
    return compute_ai_path_probabilities(
        Workspace(spark, source_dir, **options).user_events()
    )
