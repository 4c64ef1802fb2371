"""CRM account history (SCD Type 2) for point-in-time lookups of ARR, segment and owner."""

from pyspark.sql import DataFrame, SparkSession

from orgpulse.models.change_logs import find_overlapping_versions, versions
from orgpulse.operators.keys import KeyViolationError
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace


def account_history(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merge new CRM changes into the account history table and return it.

    A version is valid from ``valid_from`` (null for the initial snapshot) to ``valid_to``,
    exclusive. Every change is retained, because a no-op change can start a version once an
    earlier change arrives late. Only accounts with new changes are recomputed.
    """
    work = Workspace(spark, source_dir, **options)
    change_log = work.tables.account_changes
    history = work.tables.account_history
    changes = work.sources.read("account_updates").distinct()
    if not change_log.exists():
        changes = changes.unionByName(
            work.sources.read("crm_accounts"), allowMissingColumns=True
        )
    change_log.insert_missing(changes)

    changed_ids = (
        change_log.read_added_since(history.notes().get("source_version", 0))
        .select("id")
        .distinct()
    )
    account_versions = materialize(
        versions(change_log.read().join(changed_ids, "id", "semi"))
    )
    if overlaps := find_overlapping_versions(account_versions).take(3):
        raise KeyViolationError(
            f"{history.name} has versions that overlap the next: {overlaps}"
        )
    if history.exists():
        account_versions = account_versions.unionByName(
            history.read().join(changed_ids, "id", "anti")
        )
    history.replace(
        account_versions, notes={"source_version": change_log.version()}, check_key=True
    )
    return history.read()
