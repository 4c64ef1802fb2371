"""Catalog of the tables in a target folder, with their keys and partitioning."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orgpulse.models.daily_activity import GRAIN
from orgpulse.models.staging import EVENT_VERSION_COLUMNS, with_labels
from orgpulse.sinks.editions import list_unused_editions
from orgpulse.sinks.event_dates import EventDateIndex
from orgpulse.sinks.table import Table
from orgpulse.sources.tables import FILE_VERSION_COLUMNS

_CHECK_KEY = ("model", "check_name", "column_name")
_LINE_KEY = ("file_name", "line_id")


class Warehouse:
    """The tables in one target folder. Each table is created on first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder.rstrip("/")
        self.published = f"{self.folder}/published"

        def table(name: str, key: Sequence[str]) -> Table:
            return Table(spark, f"{self.folder}/{name}", key)

        def partitioned_table(
            name: str, key: Sequence[str], *cluster_by: str, **kwargs
        ) -> Table:
            return Table(
                spark,
                f"{self.folder}/{name}",
                key,
                "activity_date",
                cluster_by,
                **kwargs,
            )

        # Models.
        self.staged_events = partitioned_table(
            "stg_product_events", ["uuid"], derive=with_labels
        )
        self.users = table("stg_users", ["user_id"])
        self.organizations = table("dim_organizations", ["organization_id"])
        self.daily_activity = partitioned_table(
            "fct_org_daily_activity", GRAIN, "org_id"
        )
        self.adoption = table("fct_customer_ai_adoption_30d", ["org_id"])
        self.readiness = table("fct_reference_readiness_30d", ["org_id"])
        self.user_sketches = partitioned_table(
            "org_daily_user_sketches", GRAIN, "org_id"
        )
        self.churn_model = table("churn_model", ["term"])
        self.churn_trial_model = table("churn_trial_model", ["term"])
        self.account_history = table("account_history", ["id", "version_no"])

        # Inputs ingested in addition to the source tables.
        self.feed_events = table("feed_events", _LINE_KEY)
        self.feed_quarantine = table("feed_quarantine", _LINE_KEY)
        self.user_directory = table("user_directory", ["id"])
        self.account_directory = table("account_directory", ["id"])
        self.account_changes = table("account_changes", ["id", "change_id"])
        self.raw_events = table("raw_events", [])

        # Source files already ingested into the staged events, the raw copy and the feed tables.
        self.staged_files = table("staged_files", FILE_VERSION_COLUMNS)
        self.copied_files = table("copied_files", FILE_VERSION_COLUMNS)
        self.feed_files = table("feed_files", FILE_VERSION_COLUMNS)

        # Erased users and events, which must not be re-ingested from the sources.
        self.erasure_receipts = table("erasure_receipts", ["user_id"])
        self.erased_events = table("erased_events", ["uuid"])

        # Data quality check results.
        self.daily_checks = table("daily_check_results", _CHECK_KEY)
        self.weekly_checks = table("weekly_check_results", _CHECK_KEY)
        self.failing_rows = table(
            "failing_rows", [*_CHECK_KEY, "row_id", "activity_date"]
        )

        # Streaming outputs and the state persisted between micro-batches.
        self.live_daily_activity = partitioned_table(
            "live_daily_activity", GRAIN, "org_id"
        )
        self.hourly_usage = partitioned_table(
            "hourly_usage", [*GRAIN, "hour_start", "event_category"], "org_id"
        )
        self.sync_quality = table("sync_quality", ["sync_hour"])
        self.ai_acceptance = table("ai_acceptance", ["activity_date", "ai_feature"])
        self.silence_alerts = table("silence_alerts", ["org_id", "silent_since"])
        self.seen_events = partitioned_table("seen_events", EVENT_VERSION_COLUMNS)
        self.seen_ai_events = partitioned_table("seen_ai_events", EVENT_VERSION_COLUMNS)
        self.active_spans = table("active_spans", ["org_id", "first_at"])

    def all_tables(self) -> list[Table]:
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def unused_folders(self) -> list[str]:
        """List the folders a retention job may delete. Call only while no job is running."""
        unused = [
            folder for table in self.all_tables() for folder in table.unused_folders()
        ]
        unused += EventDateIndex(self.staged_events).unused_folders()
        return unused + list_unused_editions(self._spark, self.published)

    def holding_events(self) -> list[Table]:
        """Return the tables that contain event-level rows with sender IDs."""
        state_tables = [self.seen_events, self.seen_ai_events]
        return [self.raw_events, self.feed_events, self.staged_events, *state_tables]

    def create_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary SQL view."""
        for table in self.all_tables():
            if table.exists():
                table.read().createOrReplaceTempView(table.name)

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.folder}/stream_checkpoints/{stream_name}"
