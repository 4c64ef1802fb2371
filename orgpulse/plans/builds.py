"""Full builds of individual models. Upstream models are read if stored, and computed otherwise.

``notes`` are recorded in the table's commit metadata.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orgpulse.functions.events import EXTRACTED_AT
from orgpulse.models import staging
from orgpulse.periods import QUARTER_DAYS
from orgpulse.workspace import Workspace


def get_latest_extraction_time(deliveries: DataFrame) -> datetime:
    """Return the latest extraction time, or ``datetime.min`` if there are no deliveries."""
    (max_extracted_at,) = deliveries.agg(F.max(EXTRACTED_AT)).first()
    return max_extracted_at or datetime.min


def build_staged_events(work: Workspace, **notes) -> None:
    """Overwrite the staged events as load 1, the baseline for daily incremental refreshes."""
    # List files first, so one that lands during the build is reprocessed rather than missed.
    files = work.sources.files("product_events")
    checkpoint = {
        "load_no": 1,
        "built_in": work.tables.staged_events.version() + 1,
        "watermark": get_latest_extraction_time(files.rows).isoformat(),
        "feed_version": work.tables.feed_events.version(),
    }
    staged = staging.stage_events(work.deliveries()).withColumn("load_no", lit(1))
    work.tables.staged_events.replace(staged, notes=checkpoint | notes)
    work.tables.staged_files.replace(files.listing)


def copy_raw_events(work: Workspace) -> None:
    """Copy the raw events into a new target. Later reads use the copy in place of those files."""
    if work.tables.copied_files.exists():
        raise FileExistsError(f"{work.tables.raw_events.path} holds a copy already")
    files = work.sources.files("product_events")
    work.tables.raw_events.replace(work.without_erased_events(files.rows))
    work.tables.copied_files.replace(files.listing)


def build_users(work: Workspace, check_key: bool = True) -> None:
    work.tables.users.replace(
        staging.stage_users(work.user_directory()), check_key=check_key
    )


def build_organizations(work: Workspace, check_key: bool = True) -> None:
    organizations = staging.stage_organizations(work.sources.read("product_orgs"))
    work.tables.organizations.replace(organizations, check_key=check_key)


def refresh_users(work: Workspace) -> None:
    """Write the user dimension only if missing or changed, so a new version signals a change."""
    users_table = work.tables.users
    current_users = staging.stage_users(work.user_directory())
    if (
        not users_table.exists()
        or not staging.find_changed_users(users_table.read(), current_users).isEmpty()
    ):
        build_users(work)


def refresh_dimensions(work: Workspace) -> None:
    """Refresh the user dimension, and the organization dimension if its table exists."""
    refresh_users(work)
    if work.tables.organizations.exists():
        build_organizations(work)


def get_input_versions(work: Workspace) -> dict[str, int]:
    staged = work.tables.staged_events
    users = work.tables.users
    return {"source_version": staged.version(), "users_version": users.version()}


def build_daily_activity(work: Workspace, check_key: bool = True, **notes) -> None:
    """Overwrite the core mart and record the input table versions it was built from."""
    notes |= get_input_versions(work)
    mart_rows = work.mart_rows(work.staged_events())
    work.tables.daily_activity.replace(mart_rows, notes=notes, check_key=check_key)


def ensure_daily_tables(work: Workspace) -> None:
    """Build the staged events and the core mart if they do not exist in the target."""
    if not work.tables.staged_events.exists():
        build_staged_events(work)
    if not work.tables.daily_activity.exists():
        refresh_users(work)
        build_daily_activity(work)


def build_adoption(work: Workspace, **notes) -> None:
    """Upsert today's scores. Organizations without recent AI usage keep their existing row."""
    work.tables.adoption.upsert(work.adoption(), notes=notes)


def build_readiness(work: Workspace, window_days: int = QUARTER_DAYS, **notes) -> None:
    work.tables.readiness.replace(
        work.readiness(window_days), notes=notes, check_key=True
    )
