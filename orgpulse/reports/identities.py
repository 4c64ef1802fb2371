"""Unresolved senders whose events the mart drops, and identity stitching to recover them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from orgpulse.functions import events as rules
from orgpulse.functions.basics import first_match, normalized, coalesce_zero
from orgpulse.functions.json_objects import with_json_values
from orgpulse.models.staging import stage_with_properties
from orgpulse.operators.components import connected_components
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

LINK_EVENT = "identity:linked"


def find_unresolved_senders(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Return senders with no organization, each with a ``reason``.

    Events are pre-aggregated so that only one row per sender is joined to the user directory.
    """
    sender_id = col("distinct_id")
    sender_stats = (
        staged.filter(rules.is_user_level())
        .groupBy(sender_id)
        .agg(
            count("*").alias("event_count"),
            count_if(rules.in_category(rules.AI)).alias("ai_events"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
    )
    normalized_id = normalized(sender_id)
    reason_rules = [
        (sender_id.isNull() | (sender_id == ""), "no_id"),
        (col("user_id").isNotNull(), "user_without_org"),
        (
            col("near_id").isNotNull() | rules.is_system_sender(normalized_id),
            "near_match",
        ),
        (sender_id.startswith(rules.ANONYMOUS_PREFIX), "anonymous"),
    ]
    return (
        sender_stats.join(users, sender_id == col("user_id"), "left")
        .filter(col("organization_id").isNull())
        .join(
            users.select(col("user_id").alias("near_id")),
            normalized_id == col("near_id"),
            "left",
        )
        .withColumn("reason", first_match(reason_rules, "unknown"))
        .select(
            sender_id, "reason", "event_count", "ai_events", "first_date", "last_date"
        )
    )


def unresolved_identities(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List senders with no organization, with the likely reason and dropped event counts."""
    workspace = Workspace(spark, source_dir, **options)
    return find_unresolved_senders(workspace.staged_events(), workspace.users())


def extract_identity_links(link_events: DataFrame) -> DataFrame:
    """Extract pairs of ids that identify the same person from the ``properties`` of link events."""

    def is_linkable_id(col_name: str) -> Column:
        return (col(col_name) != "") & ~rules.is_system_sender(col(col_name))

    parsed_events = with_json_values(link_events, "properties", previous_id="string")
    # Materialize first; otherwise each filter predicate would re-parse the JSON.
    id_pairs = materialize(parsed_events.select("distinct_id", "previous_id"))
    return id_pairs.filter(
        is_linkable_id("distinct_id") & is_linkable_id("previous_id")
    )


def stitch_identities(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Map each linked id to its identity group. Expects ``properties`` only on link events."""
    event_counts = materialize(
        staged.groupBy("distinct_id", "properties").agg(count("*").alias("events"))
    )
    members = materialize(
        connected_components(
            extract_identity_links(event_counts.filter(col("properties").isNotNull()))
        )
        .withColumnRenamed("node", "distinct_id")
        .join(users, col("distinct_id") == col("user_id"), "left")
    )
    min_org_id = F.min("organization_id")
    max_org_id = F.max("organization_id")
    identity_groups = members.groupBy("component").agg(
        F.min("distinct_id").alias("identity_id"),
        count("*").alias("group_size"),
        count("user_id").alias("known_users"),
        when(min_org_id == max_org_id, min_org_id).alias("org_id"),
    )
    sender_totals = event_counts.groupBy("distinct_id").agg(
        F.sum("events").alias("events")
    )
    return (
        join_broadcast_or_salted(
            members, identity_groups, ["component"], by=["distinct_id"]
        )
        .join(sender_totals, "distinct_id", "left")
        .select(
            "distinct_id",
            "identity_id",
            "group_size",
            "known_users",
            "org_id",
            coalesce_zero("events").alias("event_count"),
        )
    )


def identity_stitching(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Resolve identity links transitively to match anonymous senders to users.

    Each linked id gets its group's smallest id as ``identity_id``. A group has an organization
    only if its known users map to exactly one.
    """
    workspace = Workspace(spark, source_dir, **options)
    staged = stage_with_properties(workspace.deliveries(), col("event") == LINK_EVENT)
    return stitch_identities(staged, workspace.users())
