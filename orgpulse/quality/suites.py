"""Data quality check suites for each model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orgpulse.functions.events import CATEGORIES, SYSTEM_LEVEL, USER_LEVEL
from orgpulse.functions.scores import ADOPTION_TIERS, LOWEST_ADOPTION_TIER, is_paying
from orgpulse.functions.times import date_of
from orgpulse.models.daily_activity import CATEGORY_COUNTS, GRAIN
from orgpulse.periods import days_before
from orgpulse.quality.checks import (
    CheckSuite,
    accepted_range,
    accepted_values,
    not_null,
    rule,
)
from orgpulse.reports.advocacy import REFERENCE_TIERS
from orgpulse.workspace import Workspace

# Sanity bounds for a single organization-day and for scores.
MAX_ACTIVITY_AGE_DAYS = 365
MAX_DAILY_EVENTS = 1_000_000
MAX_DAILY_USERS = 50_000
SCORE_RANGE = (0, 100)


def staged_events_suite() -> CheckSuite:
    """Require unique events, each with a name, a date, and a valid source and category."""
    checks = [
        not_null("uuid"),
        not_null("event"),
        not_null("activity_date"),
        accepted_values("event_source", [SYSTEM_LEVEL, USER_LEVEL]),
        accepted_values("event_category", CATEGORIES),
    ]
    return CheckSuite("stg_product_events", ["uuid"], checks, is_cheap_to_reread=True)


def users_suite() -> CheckSuite:
    return CheckSuite("stg_users", ["user_id"], [not_null("user_id")])


def organizations_suite() -> CheckSuite:
    return CheckSuite(
        "dim_organizations", ["organization_id"], [not_null("organization_id")]
    )


def daily_activity_suite(today: date) -> CheckSuite:
    """Require one row per organization and day, dated within the last year, with counts in range."""
    required_cols = [
        *GRAIN,
        "total_event_count",
        "unique_user_count",
        "avg_events_per_user",
    ]
    checks = [
        *map(not_null, required_cols),
        accepted_range(
            "activity_date", days_before(today, MAX_ACTIVITY_AGE_DAYS), today
        ),
        accepted_range("total_event_count", 0, MAX_DAILY_EVENTS),
        accepted_range("unique_user_count", 0, MAX_DAILY_USERS),
    ]
    return CheckSuite("fct_org_daily_activity", GRAIN, checks)


def business_rules_suite() -> CheckSuite:
    """Require consistency across a mart row's columns and its organization's ``seats``."""
    total = col("total_event_count")
    users = col("unique_user_count")
    arr = col("current_arr")
    category_total = sum(map(col, CATEGORY_COUNTS.values()))
    created_date = date_of("org_created_date")
    checks = [
        rule("covers_categories", "total_event_count", category_total <= total),
        rule("within_total", "top_event_count", col("top_event_count") <= total),
        rule("within_total", "unique_user_count", users.between(1, total)),
        # The organization's system sender counts as one additional user.
        rule("within_seats", "unique_user_count", users <= col("seats") + 1),
        rule("after_creation", "activity_date", col("activity_date") >= created_date),
        rule("not_negative", "current_arr", arr >= 0),
        rule("within_revenue", "current_arr", arr <= col("annualrevenue")),
        rule(
            "follows_arr",
            "is_paying_customer",
            col("is_paying_customer") == is_paying(arr),
        ),
    ]
    return CheckSuite("fct_org_daily_activity", GRAIN, checks)


def adoption_suite() -> CheckSuite:
    """Require one row per organization, with a score in range and a valid tier."""
    checks = [
        not_null("org_id"),
        not_null("effective_adoption_score"),
        accepted_range("effective_adoption_score", *SCORE_RANGE),
        accepted_values(
            "adoption_tier", [*ADOPTION_TIERS.values(), LOWEST_ADOPTION_TIER]
        ),
    ]
    return CheckSuite("fct_customer_ai_adoption_30d", ["org_id"], checks)


def readiness_suite() -> CheckSuite:
    """Require one row per organization, with both scores in range."""
    checks = [
        not_null("org_id"),
        accepted_range("health_score", *SCORE_RANGE),
        accepted_range("reference_readiness_score", *SCORE_RANGE),
    ]
    return CheckSuite("fct_reference_readiness_30d", ["org_id"], checks)


def reference_tier_suite() -> CheckSuite:
    """Require one row per organization, with a valid tier."""
    checks = [not_null("org_id"), accepted_values("reference_tier", REFERENCE_TIERS)]
    return CheckSuite("reference_tier_assignment", ["org_id"], checks)


def staging_checks(work: Workspace) -> list[tuple[CheckSuite, DataFrame]]:
    """Return each staging suite paired with the DataFrame it validates."""
    return [
        (staged_events_suite(), work.staged_events()),
        (users_suite(), work.users()),
        (organizations_suite(), work.organizations()),
    ]


def mart_checks(work: Workspace) -> list[tuple[CheckSuite, DataFrame]]:
    return [(daily_activity_suite(work.today), work.daily_activity())]


def scorecard_checks(work: Workspace) -> list[tuple[CheckSuite, DataFrame]]:
    """Return each scorecard suite paired with its stored table, including rows from earlier runs."""
    return [
        (adoption_suite(), work.tables.adoption.read_or(work.adoption)),
        (readiness_suite(), work.tables.readiness.read_or(work.readiness)),
    ]
