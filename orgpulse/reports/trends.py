"""Usage trends per organization. Windows run over daily or weekly aggregates, never raw events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from orgpulse.functions.basics import first_match
from orgpulse.functions.times import date_of, date_series, week_start
from orgpulse.periods import complete_week_bounds, days_after, days_before
from orgpulse.workspace import Workspace

ANOMALY_FACTOR = 4
MIN_BASELINE = 20
ONBOARDING_DAYS = 30


def fill_gaps(
    df: DataFrame, period_col: str, end_date: date, step_days: int
) -> DataFrame:
    """Zero-fill missing periods in each organization's time series through ``end_date``."""
    count_cols = [name for name in df.columns if name not in ("org_id", period_col)]
    next_period = lead(period_col).over(
        Window.partitionBy("org_id").orderBy(period_col)
    )
    fill_end = coalesce(date_sub(next_period, step_days), lit(end_date))
    return (
        df.withColumn("periods", date_series(period_col, fill_end, step_days))
        .select(
            "org_id", *count_cols, posexplode("periods").alias("offset", period_col)
        )
        .withColumns(
            {c: when(col("offset") == 0, col(c)).otherwise(0) for c in count_cols}
        )
        .select(
            "org_id",
            period_col,
            *count_cols,
            col("offset").alias("periods_without_row"),
        )
    )


def weekly_trend(
    daily_activity: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Build each organization's weekly time series. Both bounds are Mondays and are inclusive."""
    weekly_activity = (
        daily_activity.filter(
            col("activity_date").between(first_week, days_after(last_week, 6))
        )
        .groupBy("org_id", week_start("activity_date").alias("week_start"))
        .agg(
            F.sum("total_event_count").alias("event_count"),
            F.sum("ai_events").alias("ai_events"),
            count("*").alias("active_days"),
        )
    )
    previous_count = lag("event_count").over(
        Window.partitionBy("org_id").orderBy("week_start")
    )
    return fill_gaps(weekly_activity, "week_start", last_week, 7).select(
        *weekly_activity.columns,
        try_divide(col("event_count") - previous_count, previous_count).alias(
            "change_ratio"
        ),
        col("periods_without_row").cast("long").alias("silent_weeks"),
    )


def org_weekly_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report usage for every complete week, starting at each organization's first active week.

    Includes the week-over-week change and the running count of consecutive inactive weeks.
    """
    workspace = Workspace(spark, source_dir, **options)
    return weekly_trend(
        workspace.org_days(),
        *complete_week_bounds(workspace.history_start, workspace.today),
    )


def detect_volume_anomalies(
    daily_activity: DataFrame, history_start: date, today: date
) -> DataFrame:
    """Return the organization-days whose rolling 7-day volume deviates sharply from baseline."""
    daily_counts = daily_activity.filter(
        col("activity_date").between(history_start, today)
    ).select("org_id", col("activity_date").alias("check_date"), "total_event_count")
    org_window = Window.partitionBy("org_id").orderBy("check_date")
    volume = col("volume")
    baseline = col("baseline")
    prior_volumes = [
        lag(volume, 7 * weeks, 0).over(org_window) for weeks in (1, 2, 3, 4)
    ]
    middle_two_sum = (
        sum(prior_volumes) - greatest(*prior_volumes) - least(*prior_volumes)
    )
    direction_cases = [
        (volume > ANOMALY_FACTOR * baseline, "spike"),
        (volume * ANOMALY_FACTOR < baseline, "drop"),
    ]
    first_check_date = days_before(days_after(history_start, 5 * 7), 1)
    return (
        fill_gaps(daily_counts, "check_date", today, 1)
        .withColumn(
            "volume", F.sum("total_event_count").over(org_window.rowsBetween(-6, 0))
        )
        .select("org_id", "check_date", volume, (middle_two_sum / 2).alias("baseline"))
        .filter((col("check_date") >= first_check_date) & (baseline >= MIN_BASELINE))
        .withColumn("direction", first_match(direction_cases, None))
        .filter(col("direction").isNotNull())
    )


def org_volume_anomalies(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the dates on which an organization's rolling 7-day volume spikes or drops.

    An anomaly is more than four times, or less than a quarter of, the median of the previous four
    weeks. Dates with no activity are checked too; baselines under 20 events are too noisy to use.
    """
    workspace = Workspace(spark, source_dir, **options)
    return detect_volume_anomalies(
        workspace.org_days(), workspace.history_start, workspace.today
    )


def time_to_value(
    daily_activity: DataFrame,
    organizations: DataFrame,
    history_start: date,
    today: date,
) -> DataFrame:
    """Compute days to each onboarding milestone per organization created in the history window."""
    new_orgs = organizations.select(
        col("organization_id").alias("org_id"),
        date_of("created_at").alias("created_date"),
    ).filter(col("created_date").between(history_start, today))
    activity_in_range = daily_activity.filter(
        col("activity_date").between(history_start, today)
    )
    days_since_creation = datediff("activity_date", "created_date")
    age_days = when(days_since_creation >= 0, days_since_creation)
    return (
        new_orgs.join(activity_in_range, "org_id", "left")
        .groupBy("org_id", "created_date")
        .agg(
            F.min(age_days).alias("days_to_first_event"),
            F.min(when(col("ai_events") > 0, age_days)).alias("days_to_first_ai"),
            F.min(when(col("kb_events") > 0, age_days)).alias("days_to_first_kb"),
            count_if(age_days < ONBOARDING_DAYS).alias("active_days_first_30"),
        )
    )


def org_time_to_value(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report days from creation to the first event, first AI use and first knowledge-base use.

    Only covers organizations created since the start of history, whose first activity is recorded.
    """
    workspace = Workspace(spark, source_dir, **options)
    return time_to_value(
        workspace.org_days(),
        workspace.organizations(),
        workspace.history_start,
        workspace.today,
    )
