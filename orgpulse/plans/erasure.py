"""Erase deleted users from the stored tables and record an erasure receipt for each."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orgpulse.functions.events import is_system_sender
from orgpulse.models.change_logs import get_latest_states
from orgpulse.models.daily_activity import GRAIN
from orgpulse.models.staging import map_events
from orgpulse.operators.keys import join_null_safe
from orgpulse.operators.skew import (
    fits_broadcast,
    prefilter_by_keys,
    prefilter_by_any_keys,
)
from orgpulse.plans import builds, incremental
from orgpulse.sinks.scratch import materialize, scratch_scope
from orgpulse.sinks.table import Table
from orgpulse.workspace import Workspace

_COUNT_COLUMNS = [
    "raw_rows",
    "staged_events",
    "mart_rows_affected",
    "mart_rows_removed",
]
_ID_COLUMNS = ["uuid", "distinct_id"]


def user_erasure(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Erase the users whose latest change is a delete, and return a receipt for each.

    The users, all rows they sent and every version of their events are deleted from all stored
    tables, and the mart is re-aggregated. Sources are not modified; the receipts prevent later
    runs from re-ingesting those rows. Files superseded in earlier runs are not removed here: an
    erasure is complete only once a retention job has removed what ``unused_folders`` lists.
    """
    return erase_deleted_users(Workspace(spark, source_dir, **options))


def erase_deleted_users(work: Workspace) -> DataFrame:
    """Erase deleted users and return all erasure receipts.

    Receipts are written first and drive the deletes, so an interrupted run is safe to retry.
    """
    tables = work.tables
    with scratch_scope():
        incremental.refresh_daily_tables(work)
        newly_deleted = all_deleted = _find_newly_deleted_users(work)
        if tables.erasure_receipts.exists():
            all_deleted = newly_deleted.union(
                tables.erasure_receipts.read().select("user_id")
            )
        user_events = materialize(_semi_join(work.staged_events(), all_deleted))
        staged_deletes = _find_staged_events_to_erase(work, user_events)
        change_set = incremental.ChangeSet(
            staged_deletes, tables.staged_events.version(), gone=all_deleted
        )
        newly_erased_events = work.without_erased_users(user_events, "distinct_id")
        # Both must reflect only previous erasures, so define them before appending the new IDs.
        deliveries = work.deliveries()
        leftovers = _find_leftover_erased_rows(work)
        tables.erased_events.append(newly_erased_events.select("uuid"))
        uuids = tables.erased_events.read()
        if fits_broadcast(uuids):
            raw = _semi_join(deliveries, newly_deleted)
        else:
            raw = _find_raw_ids_to_erase(deliveries, newly_deleted, newly_erased_events)
            uuids = _find_uuids_from_other_senders(
                [
                    staged_deletes,
                    raw.join(newly_erased_events, "uuid", "semi"),
                    *leftovers,
                ],
                all_deleted,
            )
        _record_erasures(work, newly_deleted, newly_erased_events, raw)
        _erase_from_all_tables(work, all_deleted, staged_deletes, uuids)
        builds.refresh_dimensions(work)
        incremental.refresh_daily_activity(work, change_set)
    for table in tables.all_tables():
        table.remove_own_unused_folders()
    return tables.erasure_receipts.read()


def _find_newly_deleted_users(work: Workspace) -> DataFrame:
    """Return the ``distinct_id`` of each deleted user who has no receipt yet."""
    latest_states = get_latest_states(
        work.without_erased_users(work.sources.read("user_updates"), "id")
    )
    deleted_users = latest_states.filter(
        col("is_deleted") & ~is_system_sender(col("id"))
    )
    return materialize(deleted_users.select(col("id").alias("distinct_id")))


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return prefilter_by_keys(df, keys_df, keys_df.columns).join(
        keys_df, keys_df.columns, "semi"
    )


def _find_raw_ids_to_erase(
    deliveries: DataFrame, deleted_users: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the IDs of deliveries sent by ``deleted_users`` or matching their ``staged`` events.

    The result may include false positives. One scan serves both the receipts and the rewrite.
    """
    key_dfs = [deleted_users, staged.select("uuid")]
    return materialize(prefilter_by_any_keys(deliveries.select(_ID_COLUMNS), key_dfs))


def _record_erasures(
    work: Workspace, deleted_users: DataFrame, staged: DataFrame, raw: DataFrame
) -> None:
    """Append a receipt for each of ``deleted_users``, given their ``staged`` events.

    ``raw`` must contain all of their deliveries, and may contain others.
    """

    def count_per_user(events: DataFrame, alias: str, *group_cols: str) -> DataFrame:
        return events.groupBy("distinct_id", *group_cols).agg(count("*").alias(alias))

    daily_counts = materialize(
        count_per_user(map_events(staged, work.users()), "events", *GRAIN)
    )
    erased_counts = daily_counts.groupBy(*GRAIN).agg(F.sum("events").alias("lost"))
    erased_counts = join_null_safe(
        erased_counts, work.org_days().select(*GRAIN, "total_event_count"), GRAIN
    )
    mart_row_counts = (
        join_null_safe(daily_counts, erased_counts, GRAIN)
        .groupBy("distinct_id")
        .agg(
            count("*").alias("mart_rows_affected"),
            count_if(col("lost") == col("total_event_count")).alias(
                "mart_rows_removed"
            ),
        )
    )
    receipts = (
        deleted_users.join(
            work.users().toDF("distinct_id", "org_id"), "distinct_id", "left"
        )
        .join(count_per_user(raw, "raw_rows"), "distinct_id", "left")
        .join(count_per_user(staged, "staged_events"), "distinct_id", "left")
        .join(mart_row_counts, "distinct_id", "left")
    )
    renamed = receipts.withColumnRenamed("distinct_id", "user_id")
    work.tables.erasure_receipts.append(renamed.fillna(0, _COUNT_COLUMNS))


def _find_staged_events_to_erase(work: Workspace, user_events: DataFrame) -> DataFrame:
    """Return the staged events to delete: ``user_events`` plus any already recorded as erased.

    These determine which dates to rewrite and what to re-aggregate, avoiding a full diff of the
    events. Staging has one row per UUID, so the IDs this run has yet to record match no other rows.
    """
    prior_erasures = work.tables.erased_events
    if not prior_erasures.exists():
        return user_events
    return user_events.unionByName(
        materialize(_semi_join(work.staged_events(), prior_erasures.read()))
    )


def _find_uuids_from_other_senders(
    delete_dfs: list[DataFrame], deleted_users: DataFrame
) -> DataFrame:
    """Return the UUIDs of the rows in ``delete_dfs`` that were not sent by ``deleted_users``.

    Unlike the full set of erased IDs, these are usually few enough to broadcast, so a table can
    be rewritten in one pass instead of two.
    """
    ids = reduce(DataFrame.unionByName, (df.select(_ID_COLUMNS) for df in delete_dfs))
    return materialize(
        ids.join(deleted_users, "distinct_id", "anti").select("uuid").distinct()
    )


def _find_leftover_erased_rows(work: Workspace) -> list[DataFrame]:
    """Return raw rows of previously erased events that an interrupted run may have left behind.

    These rows are filtered out of the deliveries, so the tables are read directly.
    """
    prior_erasures = work.tables.erased_events
    if not prior_erasures.exists():
        return []
    return [
        _semi_join(table.read(), prior_erasures.read())
        for table in _delivery_tables(work)
    ]


def _delivery_tables(work: Workspace) -> list[Table]:
    """Return the stored tables that deliveries are read from."""
    tables = work.tables
    raw_copy = [tables.raw_events] if tables.copied_files.exists() else []
    return [table for table in (*raw_copy, tables.feed_events) if table.exists()]


def _erase_from_all_tables(
    work: Workspace,
    deleted_users: DataFrame,
    staged_deletes: DataFrame,
    uuids: DataFrame,
) -> None:
    """Erase ``deleted_users`` and their events from the user directory and all event tables.

    ``uuids`` must cover the staged and delivery rows to delete that came from other senders.
    """
    directory = work.tables.user_directory
    if directory.exists():
        directory_deletes = _semi_join(directory.read(), deleted_users.toDF("id"))
        _erase_from_table(
            directory,
            lambda df: work.without_erased_users(df, "id"),
            [directory_deletes],
        )
    for table in work.tables.holding_events():
        if table is work.tables.staged_events:
            _erase_from_table(
                table,
                partial(work.without_erased_events, uuids=uuids),
                [staged_deletes],
            )
        elif table.exists():
            event_ids = (
                uuids
                if table in _delivery_tables(work)
                else work.tables.erased_events.read()
            )
            delete_dfs = [
                _semi_join(table.read(), keys_df)
                for keys_df in (deleted_users, event_ids)
            ]
            _erase_from_table(
                table, partial(work.without_erased_events, uuids=event_ids), delete_dfs
            )


def _erase_from_table(
    table: Table, keep: Callable[[DataFrame], DataFrame], delete_dfs: list[DataFrame]
) -> None:
    """Rewrite the date partitions containing rows in ``delete_dfs``, which ``keep`` filters out.

    An unpartitioned table is rewritten in full, so the check stops at the first row to erase.
    """
    if not table.partition_by:
        if not all(df.isEmpty() for df in delete_dfs):
            table.keep_only(keep)
    elif affected_dates := {day for df in delete_dfs for day in table.dates_of(df)}:
        table.keep_only(keep, affected_dates)
