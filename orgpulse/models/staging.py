"""Staging: deduplicate and classify events, build dimensions and map events to organizations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    when,
    xxhash64,
)

from orgpulse.functions import events as rules
from orgpulse.functions.events import EXTRACTED_AT
from orgpulse.functions.times import date_of, timestamp_literal
from orgpulse.operators.keys import diff_snapshots, first_per_key, join_snapshots
from orgpulse.operators.repeated_keys import settle_repeats
from orgpulse.operators.skew import (
    build_bitmap,
    fits_broadcast,
    join_bitmap,
    join_clustered,
    estimate_task_count,
)
from orgpulse.periods import end_of_day
from orgpulse.sinks.scratch import materialize

EVENT_VERSION_COLUMNS = ("uuid", "event", "distinct_id", "timestamp")
STAGED_COLUMNS = (
    *EVENT_VERSION_COLUMNS,
    "activity_date",
    "org_id_direct",
    "event_source",
    "event_category",
)


def delivery_precedence() -> list[Column]:
    """Return the deduplication order: latest extraction first, with content as the tie-breaker."""
    return [
        desc_nulls_last(EXTRACTED_AT),
        desc_nulls_last("timestamp"),
        asc_nulls_last("event"),
        asc_nulls_last("distinct_id"),
    ]


def is_extracted_by(day: date) -> Column:
    """Match raw deliveries extracted by the end of ``day``."""
    return col(EXTRACTED_AT) <= timestamp_literal(end_of_day(day))


def drop_soft_deleted(deliveries: DataFrame, *extra: str) -> DataFrame:
    """Filter out soft-deleted deliveries and select the columns needed for staging."""
    return deliveries.filter(~rules.is_flagged()).select(
        *EVENT_VERSION_COLUMNS, EXTRACTED_AT, *extra
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Add each event's activity date, direct organization id, source and category."""
    return with_labels(events.withColumn("activity_date", date_of("timestamp")))


def with_labels(events: DataFrame) -> DataFrame:
    """Add or recompute the label columns derived from an event's sender and name."""
    sender = col("distinct_id")
    return events.withColumns(
        {
            "org_id_direct": rules.extract_system_org_id(sender),
            "event_source": rules.event_source(sender),
            "event_category": rules.event_category(col("event")),
        }
    )


def stage_events(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries to one classified row per event, keeping its extraction time.

    Soft deletes are dropped first, so a deleted latest delivery falls back to an older one.
    """
    return classify_events(
        _deduplicate_deliveries(drop_soft_deleted(deliveries), delivery_precedence())
    )


def stage_date_range(deliveries: DataFrame, first: date, last: date) -> DataFrame:
    """Stage the events dated from ``first`` through ``last``, inclusive.

    A correction can move an event into or out of the range, so deduplication must see all of its
    deliveries if any is in range. For large inputs, a bitmap filter drops most other events first.
    """
    in_range = date_of("timestamp").between(first, last)
    if estimate_task_count(deliveries) > 1:
        key_hash = xxhash64("uuid")
        bitmap = materialize(build_bitmap(deliveries.filter(in_range), key_hash))
        deliveries = join_bitmap(deliveries, key_hash, bitmap, "semi")
    return stage_events(deliveries).filter(in_range)


def stage_with_properties(deliveries: DataFrame, name_filter: Column) -> DataFrame:
    """Stage events, keeping the JSON ``properties`` of those whose name matches ``name_filter``.

    Deduplication must see all deliveries because a correction can rename an event, but the large
    properties payload is shuffled only for matching rows.
    """
    pruned = deliveries.withColumn("properties", when(name_filter, col("properties")))
    order = [*delivery_precedence(), asc_nulls_last("properties")]
    return classify_events(
        _deduplicate_deliveries(drop_soft_deleted(pruned, "properties"), order)
    )


def _deduplicate_deliveries(deliveries: DataFrame, order: list[Column]) -> DataFrame:
    return settle_repeats(
        deliveries, ["uuid"], lambda df: first_per_key(df, ["uuid"], order)
    )


def stage_users(raw_users: DataFrame) -> DataFrame:
    return raw_users.select(col("id").alias("user_id"), "organization_id")


def find_changed_users(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``distinct_id`` of users added, removed or reassigned between two snapshots."""
    joined = join_snapshots(old, new, ["user_id"], ["organization_id"])
    return diff_snapshots(joined, {}).select(col("user_id").alias("distinct_id"))


def stage_organizations(organizations: DataFrame) -> DataFrame:
    org_id = col("id").alias("organization_id")
    return organizations.select(org_id, "name", "domain", "created_at")


def with_org(
    rows: DataFrame,
    users: DataFrame,
    spread_by: str = "timestamp",
    output: str = "org_id",
) -> DataFrame:
    """Add the organization id embedded in ``distinct_id``, falling back to a user lookup.

    Spark broadcasts ``users`` if it is small enough. Otherwise an initial pass detects skewed
    sender keys (user, system or null) and salts them by ``spread_by``.
    """
    user_orgs = users.filter(~rules.is_system_sender(col("user_id"))).select(
        col("user_id").alias("distinct_id"), col("organization_id").alias("_users_org")
    )
    return (
        join_clustered(rows, user_orgs, ["distinct_id"], [spread_by], "left")
        .select(*rows.columns, "_users_org")
        .withColumn(
            output,
            coalesce(rules.extract_system_org_id(col("distinct_id")), "_users_org"),
        )
        .drop("_users_org")
    )


def map_events(staged: DataFrame, users: DataFrame, *extra: str) -> DataFrame:
    """Map staged events to organizations, drop unmatched events and tag AI events by feature.

    ``extra`` lists additional columns to keep.
    """
    is_ai = rules.in_category(rules.AI)
    events = with_org(staged, users)
    if not fits_broadcast(users):
        # Recompute the labels after the join to avoid shuffling them.
        events = with_labels(events)
    return events.filter(col("org_id").isNotNull()).select(
        "uuid",
        "org_id",
        "event",
        "distinct_id",
        "timestamp",
        "activity_date",
        "event_source",
        "event_category",
        is_ai.cast("int").alias("is_ai_event"),
        when(is_ai, rules.extract_feature(col("event"))).alias("ai_feature_category"),
        *extra,
    )
