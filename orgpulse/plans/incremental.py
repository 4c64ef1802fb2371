"""Incremental refreshes that read only new files and recompute only affected organization-days."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number, xxhash64

from orgpulse.functions.events import EXTRACTED_AT, SYSTEM_PREFIX
from orgpulse.functions.times import timestamp_literal
from orgpulse.models.daily_activity import GRAIN
from orgpulse.models.staging import (
    STAGED_COLUMNS,
    delivery_precedence,
    drop_soft_deleted,
    map_events,
    find_changed_users,
    stage_date_range,
    stage_events,
)
from orgpulse.operators.keys import join_null_safe
from orgpulse.operators.skew import (
    BITMAP_KEYS,
    build_bitmap,
    fits_broadcast,
    join_bitmap,
    prefilter_by_keys,
    estimate_task_count,
    anti_join_with_bitmap,
)
from orgpulse.periods import days_before, date_range, end_of_day
from orgpulse.plans.builds import (
    get_input_versions,
    get_latest_extraction_time,
    refresh_dimensions,
)
from orgpulse.sinks.event_dates import EventDateIndex
from orgpulse.sinks.scratch import materialize
from orgpulse.sinks.table import Table
from orgpulse.workspace import Workspace

CATCH_UP_DAYS = 3


class LoadBatch(NamedTuple):
    """Raw rows that have not been merged yet, extracted up to ``end``."""

    deliveries: DataFrame
    end: datetime


class ChangeSet(NamedTuple):
    """Staged events inserted or deleted since a given table version.

    ``gone`` optionally lists the ``distinct_id`` of senders with no remaining staged events.
    """

    events: DataFrame
    since_version: int
    gone: DataFrame | None = None


def merge_deliveries(staged: Table, deliveries: DataFrame, **notes) -> ChangeSet | None:
    """Upsert raw deliveries into the staged table by uuid as its next load, and return the changes.

    A delivery replaces the existing row only if it has higher precedence, so the merge is
    idempotent and order-independent. New rows are appended; only date partitions that contain
    superseded rows are rewritten.
    """
    version = staged.version()
    notes["load_no"] = staged.notes().get("load_no", 0) + 1
    load_no = lit(notes["load_no"])
    if not version:
        staged.replace(
            stage_events(deliveries).withColumn("load_no", load_no), notes=notes
        )
        return None

    incoming = _stage_load(deliveries).withColumn("load_no", load_no)
    dedup_window = Window.partitionBy("uuid").orderBy(*delivery_precedence(), "load_no")
    is_new = col("load_no") == load_no
    changed = materialize(
        _find_existing_rows(staged, incoming)
        .unionByName(incoming)
        .withColumn("wins", row_number().over(dedup_window) == 1)
        .filter(col("wins") == is_new)
        .drop("wins")
    )
    superseded = changed.filter(~is_new)
    dates = staged.dates_of(superseded)
    retained = anti_join_with_bitmap(
        staged.read(dates), superseded, ["uuid"], [staged.partition_by]
    )
    staged.replace(changed.filter(is_new), dates, notes, staying=retained)
    staged.compact()
    return ChangeSet(changed, version)


def _stage_load(deliveries: DataFrame) -> DataFrame:
    """Stage a load's events through scratch tables, scanning its source only once.

    Staging scans a large input several times, and Spark estimates a load's size as that of all its
    source files. A load that looks large is therefore materialized first to get its actual size.
    If it is still large, the staged result is already cheap to reread and is not materialized again.
    """

    def is_large(df: DataFrame) -> bool:
        return estimate_task_count(drop_soft_deleted(df)) > 1

    if is_large(deliveries):
        deliveries = materialize(drop_soft_deleted(deliveries, "_airbyte_meta"))
    events = stage_events(deliveries)
    return events if is_large(deliveries) else materialize(events)


def _find_existing_rows(staged: Table, incoming: DataFrame) -> DataFrame:
    """Return the staged rows that match the incoming uuids.

    A correction can affect any date, so the full history is searched, but without shuffling it.
    The lookup scans the uuid column if the load's ids or bitmap can be broadcast, and uses the
    bucketed ``EventDateIndex`` otherwise. Full rows are read only from matching date partitions.
    """
    can_broadcast = fits_broadcast(incoming)

    def find_matches(existing: DataFrame) -> DataFrame:
        if not can_broadcast:
            existing = prefilter_by_keys(existing, incoming, ["uuid"])
        return existing.join(incoming, "uuid", "semi")

    if can_broadcast or incoming.count() <= BITMAP_KEYS:
        return find_matches(staged.read(staged.dates_of(find_matches(staged.read()))))
    return find_matches(staged.read(EventDateIndex(staged).of(incoming)))


def split_into_loads(
    raw: DataFrame, watermark: datetime | None, today: date, catch_up_days: int
) -> list[LoadBatch]:
    """Split raw rows into one load per recent extraction day, preceded by one for older rows.

    The last ``catch_up_days`` days count as recent. Days up to the ``watermark`` have already been
    loaded, so their rows go into the first load. Every row is assigned to a load: the watermark
    only keeps load numbering stable and never filters rows out.
    """
    latest = max(get_latest_extraction_time(raw), watermark or datetime.min)
    day_ends = (
        end_of_day(days_before(today, offset)) for offset in range(catch_up_days, 0, -1)
    )
    cutoffs = [end for end in day_ends if (watermark or datetime.min) < end < latest]
    loads = []
    for start, end in pairwise([None, *cutoffs, latest]):
        remaining = (
            raw.filter(col(EXTRACTED_AT) > timestamp_literal(start)) if start else raw
        )
        loads.append(
            LoadBatch(
                remaining.filter(col(EXTRACTED_AT) <= timestamp_literal(end)), end
            )
        )
    return loads


def merge_new_feed_events(work: Workspace) -> ChangeSet | None:
    """Merge the feed events added since the last merge, as a single load."""
    staged = work.tables.staged_events
    feed = work.tables.feed_events
    merged_version = staged.notes().get("feed_version", 0)
    current_version = feed.version()
    if current_version == merged_version:
        return None
    return merge_deliveries(
        staged, feed.read_added_since(merged_version), feed_version=current_version
    )


def refresh_staged_events(
    work: Workspace,
    catch_up_days: int = 0,
    after_each_load: Callable[[ChangeSet | None], None] = lambda change: None,
) -> None:
    """Merge all rows from new source files, followed by any new feed events.

    Files are marked as processed only after all their rows are merged, so an interrupted run
    loses no data.
    """
    staged = work.tables.staged_events
    processed_files = work.tables.staged_files
    new_files = work.unread_files("product_events", processed_files)
    if new_files.count or not staged.exists():
        stored_watermark = staged.notes().get("watermark")
        watermark = (
            datetime.fromisoformat(stored_watermark) if stored_watermark else None
        )
        raw = work.without_erased_events(new_files.rows)
        for deliveries, end in split_into_loads(
            raw, watermark, work.today, catch_up_days
        ):
            after_each_load(
                merge_deliveries(staged, deliveries, watermark=end.isoformat())
            )
        processed_files.append(new_files.listing)
    after_each_load(merge_new_feed_events(work))


def follow_changes(
    work: Workspace,
    target: Table,
    count: Callable[[DataFrame], DataFrame],
    change: ChangeSet | None = None,
) -> None:
    """Incrementally refresh an organization-day table from staged events and the user dimension.

    ``count`` aggregates mapped events into target rows. It receives only the events of affected
    organization-days; other rows in the same date partitions are carried over. The target records
    its input versions in its commit metadata. If no ``change`` starts at the recorded version, such
    as after a failure between the two tables' writes, the changes are derived from a snapshot diff.
    """
    staged = work.tables.staged_events
    versions = get_input_versions(work)
    checkpoint = target.notes()
    if versions.items() <= checkpoint.items():
        return
    if any(version and not checkpoint.get(name) for name, version in versions.items()):
        target.replace(count(work.mapped_events()), notes=versions, check_key=True)
        return
    affected = materialize(
        _find_affected_org_days(work, checkpoint, change).select(*GRAIN).distinct()
    )
    dates = target.dates_of(affected)
    candidates = _prefilter_by_org_days(staged.read(dates), affected, work.users())
    events = join_null_safe(
        map_events(candidates, work.users()), affected, GRAIN, "semi"
    )
    unchanged = join_null_safe(target.read(dates), affected, GRAIN, "anti")
    target.replace(
        count(events).unionByName(unchanged), dates, versions, check_key=True
    )


def _prefilter_by_org_days(
    events: DataFrame, days: DataFrame, users: DataFrame
) -> DataFrame:
    """Drop most events outside the organization-days ``days`` to reduce the user join's shuffle."""
    if fits_broadcast(users):
        return events
    user_days = users.select(col("organization_id").alias("org_id"), "user_id").join(
        days, "org_id"
    )
    system_days = days.select(concat(lit(SYSTEM_PREFIX), "org_id"), "activity_date")
    keys = user_days.select(col("user_id").alias("distinct_id"), "activity_date").union(
        system_days
    )
    key_hash = xxhash64(*keys.columns)
    return join_bitmap(
        events, key_hash, materialize(build_bitmap(keys, key_hash)), "semi"
    )


def _find_affected_org_days(
    work: Workspace, checkpoint: dict, change: ChangeSet | None
) -> DataFrame:
    """Return events changed or reassigned since ``checkpoint``, under old and new organizations.

    Only the organization and date columns are meaningful: a reassigned user's events are collapsed
    to one row per date.
    """
    staged = work.tables.staged_events
    users = work.tables.users
    if change and change.since_version == checkpoint["source_version"]:
        events = change.events
    else:
        dates = staged.dates_changed_since(checkpoint["source_version"])
        previous = staged.read(dates, checkpoint["source_version"])
        current = staged.read(dates)
        events = previous.subtract(current).unionByName(current.subtract(previous))
    if checkpoint["users_version"] == users.version():
        return map_events(events, work.users())
    previous_users = users.read(version=checkpoint["users_version"])
    reassigned = find_changed_users(previous_users, users.read())
    if change and change.gone is not None:
        reassigned = reassigned.join(change.gone, "distinct_id", "anti")
    reassigned = materialize(reassigned)
    if not reassigned.isEmpty():
        events = events.unionByName(
            _find_active_sender_days(staged, reassigned), allowMissingColumns=True
        )
    return map_events(events, previous_users).unionByName(
        map_events(events, users.read())
    )


def _find_active_sender_days(staged: Table, senders: DataFrame) -> DataFrame:
    """Return one row for each of the ``senders`` and each date on which they have a staged event.

    The result is materialized so that each organization lookup does not rescan the history.
    """
    candidates = prefilter_by_keys(staged.read(), senders, ["distinct_id"])
    sender_days = candidates.select("distinct_id", "activity_date").distinct()
    return materialize(sender_days.join(senders, "distinct_id"))


def refresh_daily_activity(work: Workspace, change: ChangeSet | None = None) -> None:
    """Recompute the mart rows affected by changes to the staged events or users tables."""
    follow_changes(work, work.tables.daily_activity, work.mart_rows_of_mapped, change)


def refresh_daily_tables(work: Workspace, catch_up_days: int = 0) -> None:
    """Refresh the dimensions and staged events, updating the mart after each load."""
    refresh_dimensions(work)
    refresh_staged_events(work, catch_up_days, partial(refresh_daily_activity, work))


def stg_events_incremental(
    spark: SparkSession, source_dir: str, catch_up_days: int = CATCH_UP_DAYS, **options
) -> DataFrame:
    """Merge newly extracted deliveries into the staged events, and return the table.

    Older rows are merged as one load, followed by one load for each of the last ``catch_up_days``
    extraction days, and finally any new feed events. Files that are already merged are skipped.
    ``load_no`` identifies the load that supplied each event's current delivery.
    """
    work = Workspace(spark, source_dir, **options)
    refresh_staged_events(work, catch_up_days)
    return work.staged_events().select(*STAGED_COLUMNS, "load_no")


def org_daily_incremental(
    spark: SparkSession, source_dir: str, catch_up_days: int = CATCH_UP_DAYS, **options
) -> DataFrame:
    """Merge newly extracted deliveries and recompute the affected days in the core mart.

    Loads are split as in ``stg_events_incremental``. After each load, the mart's counts match a
    full build. History is also recomputed for users who changed organization.
    """
    work = Workspace(spark, source_dir, **options)
    refresh_daily_tables(work, catch_up_days)
    return work.daily_activity()


def org_daily_backfill(
    spark: SparkSession, source_dir: str, first: date, last: date, **options
) -> DataFrame:
    """Backfill the core mart from ``first`` through ``last`` using all deliveries, and return it.

    Stored upstream models are refreshed first. Partitions outside the range are left unchanged,
    even if they are stale.
    """
    if first > last:
        raise ValueError(f"the range from {first} through {last} holds no date")
    work = Workspace(spark, source_dir, **options)
    mart = work.tables.daily_activity
    if not mart.exists():
        raise FileNotFoundError(
            f"{mart.path} must be built before it can be backfilled"
        )
    refresh_dimensions(work)
    if work.tables.staged_events.exists():
        refresh_staged_events(work)

    staged = work.tables.staged_events.read_or(
        lambda: stage_date_range(work.deliveries(), first, last)
    )
    backfill_rows = work.mart_rows(
        staged.filter(col("activity_date").between(first, last))
    )
    mart.replace(
        backfill_rows,
        {day.isoformat() for day in date_range(first, last)},
        check_key=True,
    )
    return mart.read()
