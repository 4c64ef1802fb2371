"""Health score breakdown, history and sensitivity analysis."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    trim,
    try_divide,
    when,
)

from orgpulse.functions import scores
from orgpulse.functions.basics import first_match, round_decimal
from orgpulse.functions.events import is_user_level
from orgpulse.functions.times import date_of, calendar_months_between
from orgpulse.models.daily_activity import compute_daily_counts, is_in_closed_window
from orgpulse.models.readiness import compute_org_health
from orgpulse.periods import QUARTER_DAYS, RECENT_DAYS, days_before, start_of_week
from orgpulse.workspace import ReportWorkspace, Workspace

HISTORY_WEEKS = 9

# Valid range of survey ratings, and the support points awarded per star.
SATISFACTION_SCALE, POINTS_PER_STAR = (1, 5), 4
# The scorecard's default support points act as a prior worth this many responses.
ASSUMED_RESPONSES = 3
# Renewal points, keyed by the minimum number of days until renewal.
RENEWAL_BANDS = {91: scores.RENEWAL_POINTS, 31: Decimal("7.5"), 0: Decimal("5.0")}
LAPSED_POINTS = Decimal("0.0")


def score_components(health: DataFrame) -> DataFrame:
    """Return each health score's inputs, components and active days to the next usage band."""
    active_days = col("active_days")
    next_band_rules = [
        (active_days < min_days, min_days - active_days)
        for min_days in sorted(scores.USAGE_POINTS)
    ]
    return health.select(
        "org_id",
        active_days,
        "seats",
        "mean_seat_utilisation",
        "usage_component",
        "engagement_component",
        round_decimal(lit(scores.SUPPORT_POINTS), 1).alias("support_component"),
        round_decimal(lit(scores.RENEWAL_POINTS), 1).alias("renewal_component"),
        "health_score",
        first_match(next_band_rules, None).alias("days_to_next_band"),
    )


def health_score_drivers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Break down each health score to show which components lower it.

    Seat utilisation can exceed 1, because the mart counts system senders as users.
    """
    return score_components(Workspace(spark, source_dir, **options).health())


def weekly_health(
    org_days: DataFrame, users: DataFrame, week_starts: list[date]
) -> DataFrame:
    """Compute organization health on each Monday in ``week_starts``, with week-over-week change.

    All weeks are scored in one pass by exploding each mart row to every window that contains it.
    """
    activity_date = col("activity_date")
    score_date = col("score_date")
    windowed_activity = (
        org_days.filter(
            activity_date.between(
                days_before(min(week_starts), QUARTER_DAYS), max(week_starts)
            )
        )
        .withColumn("score_date", explode(lit(week_starts)))
        .filter(datediff(score_date, activity_date).between(0, QUARTER_DAYS))
    )
    org_window = Window.partitionBy("org_id").orderBy(score_date)

    def lag_one_week(col_name: str) -> Column:
        is_adjacent = lag(score_date).over(org_window) == date_sub(score_date, 7)
        return when(is_adjacent, lag(col_name).over(org_window))

    score_change = col("health_score") - lag_one_week("health_score")
    risk_worsened = (score_change < 0) & (
        col("retention_risk") != lag_one_week("retention_risk")
    )
    return compute_org_health(windowed_activity, users, per=["score_date"]).select(
        "org_id",
        score_date,
        "active_days",
        "health_score",
        "retention_risk",
        round_decimal(score_change, 1).alias("score_change"),
        coalesce(risk_worsened, lit(False)).alias("risk_worsened"),
    )


def health_score_history(
    spark: SparkSession, source_dir: str, weeks: int = HISTORY_WEEKS, **options
) -> DataFrame:
    """Return the health score and its week-over-week change for the last ``weeks`` Mondays."""
    workspace = Workspace(spark, source_dir, **options)
    week_starts = [
        days_before(start_of_week(workspace.today), 7 * weeks_ago)
        for weeks_ago in range(weeks)
    ]
    return weekly_health(workspace.org_days(), workspace.users(), week_starts)


def revised_scores(
    readiness: DataFrame,
    mapped: DataFrame,
    users: DataFrame,
    organizations: DataFrame,
    today: date,
) -> DataFrame:
    """Return the scorecard's scores alongside those computed under the revised rules."""
    masked_events = mapped.withColumn(
        "distinct_id", when(is_user_level(), col("distinct_id"))
    )
    daily_counts = compute_daily_counts(
        masked_events.filter(is_in_closed_window(today, RECENT_DAYS))
    )
    revised_health = compute_org_health(daily_counts, users).select(
        "org_id", col("health_score").alias("revised")
    )
    tenures = organizations.select(
        col("organization_id").alias("org_id"),
        calendar_months_between("created_at", lit(today)).alias("tenure_months"),
    )
    inactive_score = scores.health_score(
        lit(scores.MIN_USAGE_POINTS), lit(scores.MIN_ENGAGEMENT_POINTS)
    )
    health_score = coalesce("revised", inactive_score)
    tenure = col("tenure_months")
    return (
        readiness.join(revised_health, "org_id", "left")
        .join(tenures, "org_id", "left")
        .select(
            "org_id",
            "health_score",
            "reference_readiness_score",
            tenure,
            health_score.alias("revised_health_score"),
            scores.readiness_score(health_score, col("arr"), tenure).alias(
                "revised_readiness_score"
            ),
            scores.retention_risk(health_score).alias("revised_retention_risk"),
        )
    )


def readiness_rule_sensitivity(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compare the scorecard with a revision that corrects three of its known limitations.

    The revision uses a true 30-day window, excludes system senders from user counts, and derives
    each organization's tenure from its own creation date.
    """
    workspace = ReportWorkspace(spark, source_dir, **options)
    return revised_scores(
        workspace.readiness(),
        workspace.mapped_events(),
        workspace.users(),
        workspace.organizations(),
        workspace.today,
    )


def aggregate_recent_ratings(surveys: DataFrame, today: date) -> DataFrame:
    """Return ``survey_responses`` and total ``stars`` per organization for the last 90 days."""
    is_recent = date_of("responded_at").between(days_before(today, QUARTER_DAYS), today)
    return (
        surveys.filter(is_recent & col("score").between(*SATISFACTION_SCALE))
        .select("response_id", trim("organization_id").alias("org_id"), "score")
        .distinct()
        .groupBy("org_id")
        .agg(count("*").alias("survey_responses"), F.sum("score").alias("stars"))
    )


def compute_days_to_renewal(
    terms: DataFrame, main_accounts: DataFrame, today: date
) -> DataFrame:
    """Compute ``days_to_renewal`` for each organization's main account, including future terms."""
    return (
        terms.filter(~col("is_cancelled").eqNullSafe(True))
        .groupBy("account_id")
        .agg(datediff(date_of(F.max("renews_at")), lit(today)).alias("days_to_renewal"))
        .join(main_accounts.select("account_id", "org_id"), "account_id")
    )


def health_score_with_support_and_renewal(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Recompute the health score with measured support and renewal points instead of the defaults.

    Support uses valid survey scores from the last 90 days, smoothed towards the default when there
    are few responses. Renewal uses the days until the main account's last uncancelled term ends.
    An expired term scores zero, and an unknown term gets the default points.
    """
    workspace = Workspace(spark, source_dir, **options)
    surveys, terms = map(workspace.sources.read, ("support_surveys", "account_terms"))
    response_count = col("survey_responses")
    days_to_renewal = col("days_to_renewal")
    total_points = (
        POINTS_PER_STAR * col("stars") + ASSUMED_RESPONSES * scores.SUPPORT_POINTS
    )
    support = round_decimal(total_points / (response_count + ASSUMED_RESPONSES), 1)
    band_rules = [
        (days_to_renewal >= min_days, points)
        for min_days, points in RENEWAL_BANDS.items()
    ]
    unknown_term_rule = (days_to_renewal.isNull(), scores.RENEWAL_POINTS)
    renewal = round_decimal(
        first_match([unknown_term_rule, *band_rules], LAPSED_POINTS), 1
    )
    usage = col("usage_component")
    engagement = col("engagement_component")
    measured_score = scores.health_score(usage, engagement, support, renewal)
    return (
        workspace.health()
        .join(aggregate_recent_ratings(surveys, workspace.today), "org_id", "left")
        .fillna(0, ["survey_responses", "stars"])
        .join(
            compute_days_to_renewal(terms, workspace.main_accounts(), workspace.today),
            "org_id",
            "left",
        )
        .select(
            "org_id",
            response_count,
            try_divide("stars", response_count).alias("mean_satisfaction"),
            days_to_renewal,
            usage,
            engagement,
            support.alias("support_component"),
            renewal.alias("renewal_component"),
            measured_score.alias("health_score"),
            scores.retention_risk(measured_score).alias("retention_risk"),
            col("health_score").alias("scorecard_health_score"),
        )
    )
