"""Peer benchmarks within a segment, and grouping of organizations into customer families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orgpulse.functions.basics import normalized
from orgpulse.functions.scores import paid_arr
from orgpulse.models.accounts import main_accounts
from orgpulse.models.daily_activity import is_in_open_window
from orgpulse.operators.components import connected_components
from orgpulse.operators.keys import join_null_safe
from orgpulse.operators.ranking import (
    cumulative_distribution,
    median_of,
    percent_rank_from_distribution,
)
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.periods import RECENT_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace


def compute_benchmarks(daily_activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate usage per organization and compute exact percent ranks within each segment."""
    segment_keys = ["account_segment"]
    usage = materialize(
        daily_activity.groupBy("org_id")
        .agg(
            F.sum("total_event_count").alias("event_count"),
            (F.sum("ai_events") / F.sum("total_event_count")).alias("ai_share"),
        )
        .join(accounts, "org_id", "left")
        .select("org_id", *segment_keys, "event_count", "ai_share")
    )
    event_distribution = cumulative_distribution(usage, segment_keys, "event_count")
    event_ranks = event_distribution.select(
        *segment_keys,
        "event_count",
        col("group_total").alias("peer_count"),
        percent_rank_from_distribution().alias("event_percentile"),
    )
    ai_ranks = cumulative_distribution(usage, segment_keys, "ai_share").select(
        *segment_keys,
        "ai_share",
        percent_rank_from_distribution().alias("ai_percentile"),
    )
    medians = event_distribution.groupBy(*segment_keys).agg(
        median_of("event_count").alias("segment_median_events")
    )
    return (
        usage.transform(join_null_safe, event_ranks, [*segment_keys, "event_count"])
        .transform(join_null_safe, ai_ranks, [*segment_keys, "ai_share"])
        .transform(join_null_safe, medians, segment_keys)
    )


def peer_benchmarks(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rank organizations within their segment by event count and AI share over the last 30 days."""
    workspace = Workspace(spark, source_dir, **options)
    recent = workspace.org_days().filter(
        is_in_open_window(workspace.today, RECENT_DAYS)
    )
    return compute_benchmarks(recent, workspace.main_accounts())


def build_family_links(organizations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build edges from each organization to the lowest org ID sharing its domain or account name.

    This connects all organizations sharing a value with one edge each instead of one per pair.
    """
    org_id = col("organization_id")
    domains = organizations.select(org_id, lit("domain"), normalized("domain"))
    org_accounts = accounts.join(
        organizations.select(org_id), org_id == col("organization_id__c")
    )
    match_keys = (
        domains.union(org_accounts.select(org_id, lit("name"), normalized("name")))
        .toDF("org_id", "kind", "value")
        .filter(col("value") != "")
    )
    min_org_ids = match_keys.groupBy("kind", "value").agg(
        F.min("org_id").alias("first_org_id")
    )
    return (
        join_broadcast_or_salted(
            match_keys, min_org_ids, ["kind", "value"], by=["org_id"]
        )
        .filter(col("org_id") != col("first_org_id"))
        .select("org_id", "first_org_id")
    )


def group_into_families(organizations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each organization with the ID, size and total ARR of its customer family."""
    components = connected_components(build_family_links(organizations, accounts))
    members = materialize(
        organizations.select(col("organization_id").alias("org_id"))
        .join(components.withColumnRenamed("node", "org_id"), "org_id", "left")
        .join(main_accounts(accounts), "org_id", "left")
        .select(
            "org_id", coalesce("component", "org_id").alias("component"), "current_arr"
        )
    )
    family_totals = members.groupBy("component").agg(
        F.min("org_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum(paid_arr(col("current_arr"))).alias("family_arr"),
    )
    enriched = join_broadcast_or_salted(
        members, family_totals, ["component"], by=["org_id"]
    )
    return enriched.drop("component", "current_arr")


def customer_families(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Group organizations that belong to the same customer and sum their ARR.

    Organizations are matched transitively on domain or CRM account name, ignoring case and
    surrounding whitespace.
    """
    workspace = Workspace(spark, source_dir, **options)
    return group_into_families(workspace.organizations(), workspace.accounts())
