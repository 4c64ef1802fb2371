"""Scoring rules for both scorecards.

All arithmetic is decimal: scores are rounded and compared at tier boundaries, where floating-point
error would put an organization in the wrong tier. Thresholds are listed in descending order.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from orgpulse.functions.basics import first_match, round_decimal

# Adoption score: points per percent of AI events, per AI feature and per percent of engagement.
POINTS_PER_AI_PERCENT = Decimal("0.4")
POINTS_PER_AI_FEATURE = 3
POINTS_PER_ENGAGEMENT_PERCENT = Decimal("0.3")
ASSUMED_ENGAGEMENT_PERCENT = 85
# Adoption tiers, keyed by minimum unrounded score.
ADOPTION_TIERS = {90: "Champion", 70: "Adopter", 50: "Growing"}
LOWEST_ADOPTION_TIER = "At-Risk"

# Health score: usage points, keyed by minimum active days.
USAGE_POINTS = {28: Decimal("33.3"), 22: Decimal("29.8"), 16: Decimal("24.5")}
MIN_USAGE_POINTS = Decimal("17.5")
# Engagement points, keyed by average seat utilization on active days (exclusive lower bound).
ENGAGEMENT_POINTS = {Decimal("0.75"): Decimal("33.3"), Decimal("0.5"): Decimal("28.0")}
MIN_ENGAGEMENT_POINTS = Decimal("22.8")
# The scorecard uses the same support and renewal points for every organization.
SUPPORT_POINTS = Decimal("17.0")
RENEWAL_POINTS = Decimal("10.0")
# Retention risk, keyed by minimum health score.
HEALTHY_SCORE = 90
RETENTION_RISKS = {HEALTHY_SCORE: "Low", 70: "Medium"}
HIGHEST_RISK = "High"

# Readiness score: weighted health, size (by exclusive ARR threshold), tenure and fixed
# willingness points.
HEALTH_WEIGHT = Decimal("0.35")
LARGE_ACCOUNT_ARR = 150_000
SIZE_POINTS = {250_000: Decimal("45"), LARGE_ACCOUNT_ARR: Decimal("43")}
MIN_SIZE_POINTS = Decimal("33.75")
TENURE_START = date(2023, 1, 1)
LONG_TENURE_MONTHS = 12
LONG_TENURE_POINTS = Decimal("14.25")
SHORT_TENURE_POINTS = Decimal("10.5")
WILLINGNESS_POINTS = 5


def unrounded_adoption_score(
    ai_percent: Column,
    ai_features: Column,
    engagement: Column | int = ASSUMED_ENGAGEMENT_PERCENT,
) -> Column:
    ai_points = ai_percent * POINTS_PER_AI_PERCENT + ai_features * POINTS_PER_AI_FEATURE
    return ai_points + engagement * POINTS_PER_ENGAGEMENT_PERCENT


def adoption_tier(unrounded_score: Column) -> Column:
    cases = [
        (unrounded_score >= threshold, tier)
        for threshold, tier in ADOPTION_TIERS.items()
    ]
    return first_match(cases, LOWEST_ADOPTION_TIER)


def usage_points(active_days: Column) -> Column:
    cases = [
        (active_days >= threshold, points) for threshold, points in USAGE_POINTS.items()
    ]
    return round_decimal(first_match(cases, MIN_USAGE_POINTS), 1)


def engagement_points(user_days: Column, seat_days: Column) -> Column:
    """Score seat utilization (``user_days / seat_days``), cross-multiplying to avoid division."""
    cases = [
        ((seat_days > 0) & (user_days > seat_days * threshold), points)
        for threshold, points in ENGAGEMENT_POINTS.items()
    ]
    return round_decimal(first_match(cases, MIN_ENGAGEMENT_POINTS), 1)


def health_score(
    usage: Column,
    engagement: Column,
    support: Column | Decimal = SUPPORT_POINTS,
    renewal: Column | Decimal = RENEWAL_POINTS,
) -> Column:
    """Sum the four health score components."""
    return round_decimal(usage + engagement + support + renewal, 1)


def retention_risk(health: Column) -> Column:
    cases = [(health >= threshold, risk) for threshold, risk in RETENTION_RISKS.items()]
    return first_match(cases, HIGHEST_RISK)


def readiness_score(health: Column, arr: Column, tenure_months: Column) -> Column:
    """Sum weighted health, size, tenure and willingness; null ARR or tenure gets minimum points."""
    size_cases = [
        (arr > threshold, points) for threshold, points in SIZE_POINTS.items()
    ]
    size = first_match(size_cases, MIN_SIZE_POINTS)
    has_long_tenure = tenure_months > LONG_TENURE_MONTHS
    tenure = when(has_long_tenure, LONG_TENURE_POINTS).otherwise(SHORT_TENURE_POINTS)
    return round_decimal(health * HEALTH_WEIGHT + size + tenure + WILLINGNESS_POINTS, 1)


def is_case_study_ready(health: Column, arr: Column) -> Column:
    return coalesce((arr > LARGE_ACCOUNT_ARR) & (health >= HEALTHY_SCORE), lit(False))


def is_paying(arr: Column) -> Column:
    return coalesce(arr > 0, lit(False))


def paid_arr(arr: Column) -> Column:
    """Return ARR for use in totals, replacing null or negative values with 0."""
    return greatest(arr, lit(0.0))
