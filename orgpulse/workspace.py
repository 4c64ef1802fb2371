"""Shared context for every job: source tables, stored tables and the run date."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orgpulse.functions.events import is_user_level
from orgpulse.functions.times import timestamp_literal
from orgpulse.models import accounts, change_logs, staging
from orgpulse.models import daily_activity as mart
from orgpulse.models.adoption import (
    build_adoption_scorecard,
    aggregate_ai_usage,
    score_adoption,
)
from orgpulse.models.readiness import compute_org_health, build_readiness_scorecard
from orgpulse.operators.skew import fits_broadcast, anti_join_with_bitmap
from orgpulse.periods import (
    DEFAULT_HISTORY_START,
    DEFAULT_TODAY,
    QUARTER_DAYS,
    RECENT_DAYS,
    run_time,
)
from orgpulse.sinks.scratch import materialize, new_scratch_path
from orgpulse.sinks.table import Table
from orgpulse.sinks.warehouse import Warehouse
from orgpulse.sources.tables import SourceFiles, Sources


class Workspace:
    """Provides the inputs and models of a single run as lazy DataFrames.

    Models materialized in the target directory are read from there, so reports do not repeat the
    daily run's work. All other models are computed from the sources. The ``**options`` of every
    job and report are the keyword arguments of this class:

    ``target_dir``
        Directory of the stored tables. Defaults to a new one under ``spark.checkpoint.dir``.
    ``today``
        The reference date for windows, checks and load timestamps.
    ``history_start``
        The first date with complete event data, for reports that need this lower bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        *,
        target_dir: str | None = None,
        today: date = DEFAULT_TODAY,
        history_start: date = DEFAULT_HISTORY_START,
    ):
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self.tables = Warehouse(spark, target_dir or new_scratch_path(spark))
        self.today = today
        self.history_start = history_start

    def unread_files(self, source_name: str, manifest: Table) -> SourceFiles:
        """Return the source table's files that are not yet recorded in ``manifest``."""
        return self.sources.files(
            source_name, manifest.read() if manifest.exists() else None
        )

    def deliveries(self) -> DataFrame:
        """Return all raw events from the source or its stored copy, plus those from the feed."""
        events = self.sources.read("product_events")
        if self.tables.copied_files.exists():
            new_files = self.unread_files("product_events", self.tables.copied_files)
            events = self.tables.raw_events.read().unionByName(new_files.rows)
        if self.tables.feed_events.exists():
            events = events.unionByName(
                self.tables.feed_events.read().select(*events.columns)
            )
        return self.without_erased_events(events)

    def without_erased_users(self, df: DataFrame, id_column: str) -> DataFrame:
        if not self.tables.erasure_receipts.exists():
            return df
        erased_ids = self.tables.erasure_receipts.read().select(
            col("user_id").alias(id_column)
        )
        return anti_join_with_bitmap(
            df, erased_ids, [id_column], self._date_columns(df)
        )

    def without_erased_events(
        self, raw_events: DataFrame, uuids: DataFrame | None = None
    ) -> DataFrame:
        """Drop events sent by erased users, along with all other versions of their events.

        ``uuids`` optionally limits the latter to events that have a version from another sender.
        """
        if not self.tables.erasure_receipts.exists():
            return raw_events
        remaining = self.without_erased_users(raw_events, "distinct_id")
        erased = self.tables.erased_events.read() if uuids is None else uuids
        return anti_join_with_bitmap(
            remaining, erased, ["uuid"], self._date_columns(raw_events)
        )

    def user_directory(self) -> DataFrame:
        """Return the user directory, reflecting the changes and erasures applied so far."""
        directory = self._merged_or_source(self.tables.user_directory, "product_users")
        return self.without_erased_users(directory, "id")

    def accounts(self) -> DataFrame:
        """Return the CRM accounts, reflecting the changes merged so far."""
        return self._merged_or_source(self.tables.account_directory, "crm_accounts")

    def main_accounts(self) -> DataFrame:
        return accounts.main_accounts(self.accounts())

    def users(self) -> DataFrame:
        return self.tables.users.read_or(
            lambda: staging.stage_users(self.user_directory())
        )

    def organizations(self) -> DataFrame:
        return self.tables.organizations.read_or(
            lambda: staging.stage_organizations(self.sources.read("product_orgs"))
        )

    def staged_events(self) -> DataFrame:
        return self.tables.staged_events.read_or(
            lambda: staging.stage_events(self.deliveries())
        )

    def mapped_events(self) -> DataFrame:
        """Return the staged events that map to an organization."""
        return staging.map_events(self.staged_events(), self.users())

    def user_events(self) -> DataFrame:
        """Return the user-level mapped events."""
        return self.mapped_events().filter(is_user_level())

    def usage(self, staged_df: DataFrame) -> DataFrame:
        """Map staged events to organizations and select the columns that the marts aggregate.

        If the user join needs a shuffle, materialize it to a scratch table so it runs only once.
        """
        columns = [
            *mart.GRAIN,
            "distinct_id",
            "event",
            "event_category",
            "ai_feature_category",
        ]
        users = self.users()
        usage_df = staging.map_events(staged_df, users).select(*columns)
        return usage_df if fits_broadcast(users) else materialize(usage_df)

    def mart_rows(self, staged_df: DataFrame) -> DataFrame:
        """Build the core mart rows for the given staged events."""
        return self.mart_rows_of_usage(self.usage(staged_df))

    def mart_rows_of_usage(self, usage_df: DataFrame) -> DataFrame:
        if fits_broadcast(self.users()):
            return self.mart_rows_of_mapped(usage_df)
        return self.with_context(mart.skew_aware_daily_measures(usage_df)).select(
            *mart.MART_COLUMNS
        )

    def mart_rows_of_mapped(self, mapped_df: DataFrame) -> DataFrame:
        return self.with_context(mart.daily_measures(mapped_df)).select(
            *mart.MART_COLUMNS
        )

    def daily_activity(self) -> DataFrame:
        return self.tables.daily_activity.read_or(
            lambda: self.mart_rows(self.staged_events())
        )

    def org_days(self) -> DataFrame:
        """Return the core mart's basic counts, which are cheaper to compute than the full mart."""
        daily_df = self.tables.daily_activity.read_or(
            lambda: mart.compute_daily_counts(self.mapped_events())
        )
        return daily_df.select(*mart.GRAIN, *mart.BASIC_COUNTS)

    def with_context(self, df: DataFrame) -> DataFrame:
        """Join the organization and its main account on ``org_id`` and add the load timestamp."""
        enriched_df = accounts.with_organization(df, self.organizations())
        return accounts.with_account(enriched_df, self.main_accounts()).withColumn(
            "_loaded_at", timestamp_literal(run_time(self.today))
        )

    def adoption(self) -> DataFrame:
        """Build the adoption scorecard as of ``today``.

        AI events and total events are counted from the same rows. Reading totals from the stored
        mart would be cheaper, but it may not reflect the latest load or user reassignments.
        """
        recent_events = self.staged_events().filter(
            mart.is_in_open_window(self.today, RECENT_DAYS)
        )
        return self.adoption_of(staging.map_events(recent_events, self.users()))

    def adoption_of(self, mapped_df: DataFrame) -> DataFrame:
        ai_usage = aggregate_ai_usage(
            mapped_df.filter(mart.is_in_open_window(self.today, RECENT_DAYS))
        )
        return build_adoption_scorecard(self.with_context(score_adoption(ai_usage)))

    def health(self, window_days: int = QUARTER_DAYS) -> DataFrame:
        """Compute health scores as of ``today``, with their inputs and components."""
        in_window = mart.is_in_open_window(self.today, window_days)
        return compute_org_health(self.org_days().filter(in_window), self.users())

    def readiness(self, window_days: int = QUARTER_DAYS) -> DataFrame:
        """Build the readiness scorecard as of ``today``."""
        return self.readiness_of(self.org_days(), window_days)

    def readiness_of(
        self, org_days: DataFrame, window_days: int = QUARTER_DAYS
    ) -> DataFrame:
        health = compute_org_health(
            org_days.filter(mart.is_in_open_window(self.today, window_days)),
            self.users(),
        )
        return build_readiness_scorecard(self.with_context(health), self.today)

    def _date_columns(self, df: DataFrame) -> list[str]:
        """Return a list holding the events' partition column, or an empty list if it is absent."""
        return [
            name
            for name in df.columns
            if name == self.tables.staged_events.partition_by
        ]

    def _merged_or_source(self, merged_table: Table, source_name: str) -> DataFrame:
        if merged_table.exists():
            return change_logs.get_current_rows(merged_table.read())
        return self.sources.read(source_name)


class ReportWorkspace(Workspace):
    """Reuses the staged events across models, for jobs that do not modify events."""

    def staged_events(self) -> DataFrame:
        return self._staged_events

    @cached_property
    def _staged_events(self) -> DataFrame:
        return super().staged_events()
