"""Data quality reports for the models. Failed checks are reported as rows and do not raise."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from orgpulse.models.daily_activity import GRAIN
from orgpulse.models.readiness import with_seats
from orgpulse.periods import days_before
from orgpulse.quality import suites
from orgpulse.quality.checks import REPORT_COLUMNS, evaluate, evaluate_all, failing_rows
from orgpulse.reports.advocacy import assign_reference_tiers
from orgpulse.workspace import ReportWorkspace, Workspace


def dq_staging_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the check results for the staged events and both dimensions."""
    work = Workspace(spark, source_dir, **options)
    return evaluate_all(suites.staging_checks(work)).select(*REPORT_COLUMNS)


def dq_daily_mart_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the check results for the core mart: grain, required columns and ranges."""
    work = Workspace(spark, source_dir, **options)
    return evaluate_all(suites.mart_checks(work)).select(*REPORT_COLUMNS)


def dq_scorecard_report(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the check results for both scorecards: keys, score ranges and tier labels."""
    work = ReportWorkspace(spark, source_dir, **options)
    return evaluate_all(suites.scorecard_checks(work)).select(*REPORT_COLUMNS)


def dq_reference_tier_report(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the check results for the tiered scorecard: key and tier labels."""
    tiered = assign_reference_tiers(Workspace(spark, source_dir, **options).readiness())
    results = evaluate(suites.reference_tier_suite(), tiered)
    rows_checked = col("row_count").alias("rows_checked")
    return results.select(
        "model", "check_name", "column_name", rows_checked, "failures", "passed"
    )


def dq_business_rules(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Check the core mart's business rules: consistent counts, and plausible dates and revenue.

    Count failures indicate a faulty build. Date failures indicate clock skew, and revenue failures
    indicate CRM records that need review.
    """
    work = Workspace(spark, source_dir, **options)
    mart_with_seats = with_seats(work.daily_activity(), work.users())
    return evaluate(suites.business_rules_suite(), mart_with_seats).select(
        *REPORT_COLUMNS
    )


def dq_failing_rows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Store and return the rows that fail row-level checks, so that they can be traced.

    Covers the models in which dirty input can fail a row check: the staged events, the core
    mart and the adoption scorecard.
    """
    work = ReportWorkspace(spark, source_dir, **options)
    failures = [
        failing_rows(suites.staged_events_suite(), work.staged_events()),
        failing_rows(suites.daily_activity_suite(work.today), work.org_days()),
        failing_rows(
            suites.adoption_suite(), work.tables.adoption.read_or(work.adoption)
        ),
    ]
    work.tables.failing_rows.replace(reduce(DataFrame.unionByName, failures))
    return work.tables.failing_rows.read()


def dq_freshness(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Check that the core mart's latest date is today or yesterday, and count null organizations.

    A single future-dated event makes ``is_fresh`` false, so the report also includes the latest
    non-future date and the number of future-dated rows.
    """
    work = Workspace(spark, source_dir, **options)
    day, today = col("activity_date"), work.today
    is_fresh = F.max(day).between(days_before(today, 1), today)
    return work.org_days().agg(
        F.max(day).alias("latest_date"),
        coalesce(is_fresh, lit(False)).alias("is_fresh"),
        F.max(when(day <= today, day)).alias("latest_past_date"),
        count_if(day > today).alias("future_rows"),
        count_if(col("org_id").isNull()).alias("null_org_count"),
    )


def dq_grain_violations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the organization-days that would fan out if the mart were joined to all CRM accounts.

    Each day would occur once per account, so the count is derived without generating duplicates.
    """
    work = Workspace(spark, source_dir, **options)
    multi_account_orgs = work.main_accounts().filter(col("account_count") > 1)
    fanout_counts = multi_account_orgs.select(
        "org_id", col("account_count").alias("row_count")
    )
    return work.org_days().select(*GRAIN).join(fanout_counts, "org_id")
