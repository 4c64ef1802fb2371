"""Jobs that build a single model. Upstream models are read if stored, and computed otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from orgpulse.models.staging import STAGED_COLUMNS
from orgpulse.periods import QUARTER_DAYS
from orgpulse.plans import builds
from orgpulse.workspace import Workspace


def stg_product_events(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the staged events: drop soft deletes, deduplicate to the latest delivery, and classify."""
    work = Workspace(spark, source_dir, **options)
    builds.build_staged_events(work)
    return work.staged_events().select(*STAGED_COLUMNS)


def stg_users(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the dimension that maps users to organizations, failing on duplicate or null ids."""
    work = Workspace(spark, source_dir, **options)
    builds.build_users(work)
    return work.users()


def dim_organizations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the organization dimension, failing on duplicate or null ids."""
    work = Workspace(spark, source_dir, **options)
    builds.build_organizations(work)
    return work.organizations()


def event_org_mapping(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the staged events that map to an organization, directly or through their user."""
    return Workspace(spark, source_dir, **options).mapped_events()


def account_per_org(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each organization's primary CRM account and its account count."""
    return Workspace(spark, source_dir, **options).main_accounts()


def fct_org_daily_activity(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the core mart, one row per organization and day, and return it newest first."""
    work = Workspace(spark, source_dir, **options)
    builds.build_daily_activity(work)
    return work.daily_activity().orderBy(desc("activity_date"), "org_id")


def fct_customer_ai_adoption_30d(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Score AI adoption from 30 days before ``today`` onward, and upsert it into the scorecard."""
    work = Workspace(spark, source_dir, **options)
    builds.build_adoption(work)
    return work.tables.adoption.read()


def fct_reference_readiness_30d(
    spark: SparkSession, source_dir: str, window_days: int = QUARTER_DAYS, **options
) -> DataFrame:
    """Build the health and readiness scorecard as of ``today``; return it by descending readiness.

    Despite the name, the default lookback window is 90 days; only the usage bands are based on a
    30-day month.
    """
    work = Workspace(spark, source_dir, **options)
    builds.build_readiness(work, window_days)
    return work.tables.readiness.read().orderBy(
        desc("reference_readiness_score"), "org_id"
    )
