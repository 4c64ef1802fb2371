"""Jobs that merge change logs into the user and CRM account directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from orgpulse.functions.basics import first_match, coalesce_zero
from orgpulse.models.accounts import ACCOUNT_COLUMNS, with_account
from orgpulse.models.change_logs import apply_changes, drop_deleted
from orgpulse.models.daily_activity import ACCOUNT_CONTEXT, MART_COLUMNS
from orgpulse.operators.keys import diff_snapshots, join_snapshots
from orgpulse.plans.builds import build_daily_activity
from orgpulse.sinks.table import Table
from orgpulse.workspace import Workspace

# Main account columns whose old and new values are reported, mapped to their output names.
_REPORTED_COLUMNS = {
    "account_id": "account_id",
    "current_arr": "arr",
    "account_segment": "segment",
}


def merge_change_log(directory: Table, snapshot: DataFrame, changes: DataFrame) -> None:
    """Apply ``changes`` to a directory table, initializing it from ``snapshot`` if missing."""
    if not directory.exists():
        directory.replace(
            snapshot.unionByName(changes.limit(0), allowMissingColumns=True)
        )
    directory.replace(apply_changes(directory.read(), changes), check_key=True)


def merge_user_changes(work: Workspace) -> None:
    snapshot, changes = (
        work.without_erased_users(work.sources.read(name), "id")
        for name in ("product_users", "user_updates")
    )
    merge_change_log(work.tables.user_directory, snapshot, changes)


def merge_account_changes(work: Workspace) -> None:
    snapshot, changes = map(work.sources.read, ("crm_accounts", "account_updates"))
    merge_change_log(work.tables.account_directory, snapshot, changes)


def users_merge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merge the user change log into the directory table and return the non-deleted users.

    ``origin`` marks each user as unchanged, updated or inserted relative to the source snapshot.
    The marts use the merged directory to attribute events starting with their next build or
    refresh.
    """
    work = Workspace(spark, source_dir, **options)
    snapshot = work.sources.read("product_users")
    merge_user_changes(work)
    origin_cases = [
        (col("change_id").isNull(), "unchanged"),
        (col("in_snapshot"), "updated"),
    ]
    return (
        drop_deleted(work.tables.user_directory.read())
        .join(snapshot.select("id", lit(True).alias("in_snapshot")), "id", "left")
        .select(
            *snapshot.columns, first_match(origin_cases, "inserted").alias("origin")
        )
    )


def refresh_account_columns(mart: Table, main_accounts: DataFrame) -> None:
    """Rewrite the date partitions with stale account columns, without re-aggregating events.

    The mart itself is compared with the accounts, so this also repairs an interrupted refresh.
    """
    account_context = struct(*ACCOUNT_CONTEXT)
    joined = with_account(
        mart.read().withColumn("stored", account_context), main_accounts
    )
    stale_dates = mart.dates_of(joined.filter(col("stored") != account_context))
    if stale_dates:
        refreshed = with_account(mart.read(stale_dates), main_accounts).select(
            *MART_COLUMNS
        )
        mart.replace(refreshed, stale_dates, check_key=True)


def diff_main_accounts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the organizations whose main account was added, removed, replaced or updated."""
    joined = join_snapshots(old, new, ["org_id"], ACCOUNT_COLUMNS.values())
    return diff_snapshots(joined, _REPORTED_COLUMNS).drop("change_type")


def account_context_refresh(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge the CRM change log, update the mart's account columns, and return the account diff.

    The mart is built first if this is a new target.
    """
    work = Workspace(spark, source_dir, **options)
    mart = work.tables.daily_activity
    if not mart.exists():
        build_daily_activity(work)
    old_accounts = work.main_accounts()
    merge_account_changes(work)
    new_accounts = work.main_accounts()
    refresh_account_columns(mart, new_accounts)
    mart_row_counts = mart.read().groupBy("org_id").agg(count("*").alias("mart_rows"))
    return (
        diff_main_accounts(old_accounts, new_accounts)
        .join(mart_row_counts, "org_id", "left")
        .withColumn("mart_rows", coalesce_zero("mart_rows"))
    )
