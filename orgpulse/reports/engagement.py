"""Usage concentration, active user, retention and growth reports. System events are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from orgpulse.functions.basics import first_match, coalesce_zero, sum_if
from orgpulse.functions.events import AI, in_category
from orgpulse.functions.times import week_start
from orgpulse.models.daily_activity import GRAIN, is_in_open_window
from orgpulse.periods import RECENT_DAYS, complete_week_bounds, days_after
from orgpulse.workspace import Workspace

CONCENTRATION_PERCENT = 80
# Window length in days for each rolling count column.
ROLLING_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
USER_STATES = ("new", "retained", "returned", "lapsed")


def compute_usage_concentration(user_events: DataFrame) -> DataFrame:
    """Measure how concentrated each organization's events are among its users.

    Users are bucketed by event count, so the running sum scans buckets instead of every user.
    """
    events_per_user = col("events_each")
    user_count = col("users")
    buckets = (
        user_events.groupBy("org_id", "distinct_id")
        .agg(count("*").alias("events_each"))
        .groupBy("org_id", events_per_user)
        .agg(count("*").alias("users"), F.min("distinct_id").alias("first_user"))
    )
    org_window = Window.partitionBy("org_id")
    preceding_events = (
        F.sum(events_per_user * user_count).over(
            org_window.orderBy(events_per_user.desc())
        )
        - events_per_user * user_count
    )
    # Scaled by 100 to keep the arithmetic in integers.
    shortfall = (
        CONCENTRATION_PERCENT * F.sum(events_per_user * user_count).over(org_window)
        - 100 * preceding_events
    )
    users_needed = least(
        user_count, ceil(greatest(shortfall, lit(0)) / (100 * events_per_user))
    )
    return (
        buckets.withColumn("needed", users_needed)
        .groupBy("org_id")
        .agg(
            F.sum(events_per_user * user_count).alias("event_count"),
            F.sum(user_count).alias("active_users"),
            max_by("first_user", events_per_user).alias("top_user_id"),
            (F.max(events_per_user) / F.sum(events_per_user * user_count)).alias(
                "top_user_share"
            ),
            F.sum("needed").alias("users_for_80_pct"),
        )
    )


def power_user_concentration(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Distinguish team-wide adoption from a single power user over the last 30 days.

    Reports the top user's share and the minimum number of users who account for 80% of events.
    """
    workspace = Workspace(spark, source_dir, **options)
    return compute_usage_concentration(
        workspace.user_events().filter(is_in_open_window(workspace.today, RECENT_DAYS))
    )


def rolling_active_users(user_events: DataFrame) -> DataFrame:
    """Compute exact rolling distinct user counts without collecting sets of users.

    Each active user-day adds 1 to the count, then subtracts 1 when the window expires or on the
    user's next active day, whichever is first. The count is the running sum of those deltas.
    """
    activity_date = col("activity_date")
    user_days = (
        user_events.filter(activity_date.isNotNull())
        .select(*GRAIN, "distinct_id")
        .distinct()
        .withColumn(
            "next_day",
            lead(activity_date).over(
                Window.partitionBy("distinct_id").orderBy(activity_date)
            ),
        )
    )

    def make_boundary(boundary_date: Column, window_days: int) -> Column:
        return struct(
            boundary_date.alias("activity_date"), lit(window_days).alias("leaves_span")
        )

    exits = [
        make_boundary(least("next_day", date_add(activity_date, n)), n)
        for n in ROLLING_WINDOW_DAYS.values()
    ]
    entry_count = count_if(col("leaves_span") == 0)
    daily_deltas = (
        user_days.select(
            "org_id", inline(array(make_boundary(activity_date, 0), *exits))
        )
        .groupBy(*GRAIN)
        .agg(
            *(
                (entry_count - count_if(col("leaves_span") == days)).alias(name)
                for name, days in ROLLING_WINDOW_DAYS.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("org_id").orderBy(activity_date)
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ROLLING_WINDOW_DAYS}
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def org_rolling_active_users(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts for each active organization-day."""
    return rolling_active_users(Workspace(spark, source_dir, **options).user_events())


def retention_cohorts(
    user_events: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return one row per cohort and week, from the cohort's start to the Monday ``last_week``."""
    cohort_keys = ["cohort_week", "used_ai_first_week"]
    user_window = Window.partitionBy("distinct_id").orderBy("week")

    def get_week_offset(week: Column) -> Column:
        return (datediff(week, "cohort_week") / 7).cast("int")

    weekly_active_users = (
        user_events.filter(
            col("activity_date").between(first_week, days_after(last_week, 6))
        )
        .groupBy("distinct_id", week_start("activity_date").alias("week"))
        .agg(bool_or(in_category(AI)).alias("used_ai"))
        .withColumn("cohort_week", first("week").over(user_window))
        .withColumn("used_ai_first_week", first("used_ai").over(user_window))
        .groupBy(*cohort_keys, get_week_offset(col("week")).alias("number"))
        .agg(count("*").alias("users"))
    )
    cohorts = weekly_active_users.groupBy(*cohort_keys).agg(
        sum_if(col("number") == 0, "users").alias("cohort_size"),
        map_from_entries(collect_list(struct("number", "users"))).alias(
            "users_by_week"
        ),
    )
    week_offsets = sequence(lit(0), get_week_offset(lit(last_week)))
    return (
        cohorts.withColumn("week_number", explode(week_offsets))
        .withColumn(
            "active_users",
            coalesce_zero(try_element_at("users_by_week", "week_number")),
        )
        .select(*cohort_keys, "week_number", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def user_retention_cohorts(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return weekly user retention by first active week, split by AI usage in that week."""
    workspace = Workspace(spark, source_dir, **options)
    return retention_cohorts(
        workspace.user_events(),
        *complete_week_bounds(workspace.history_start, workspace.today),
    )


def growth_accounting(
    user_events: DataFrame, accounts: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Count each week's users by state. Lapsed rows are derived from the preceding active week."""
    week, state = col("week_start"), col("state")
    user_window = Window.partitionBy("distinct_id").orderBy(week)
    prev_active_week = lag(week).over(user_window)
    next_week = date_add(week, 7)
    state_rules = [
        (prev_active_week.isNull(), "new"),
        (prev_active_week == date_sub(week, 7), "retained"),
    ]
    lapsed_row = struct(next_week.alias("week_start"), lit("lapsed").alias("state"))
    return (
        user_events.filter(
            col("activity_date").between(first_week, days_after(last_week, 6))
        )
        .select(
            "org_id", "distinct_id", week_start("activity_date").alias("week_start")
        )
        .distinct()
        .withColumn("state", first_match(state_rules, "returned"))
        .withColumn("stays", lead(week).over(user_window).eqNullSafe(next_week))
        .select(
            "org_id",
            inline(array(struct(week, state), when(~col("stays"), lapsed_row))),
        )
        .filter(week <= last_week)
        .join(accounts, "org_id", "left")
        .groupBy(week, "account_segment")
        .agg(
            count_if(state != "lapsed").alias("active_users"),
            *(count_if(state == name).alias(f"{name}_users") for name in USER_STATES),
        )
    )


def user_growth_accounting(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Break down each segment's weekly active users into new, retained and returned users.

    ``lapsed_users`` were active in the previous week but not the current one, so the change in
    active users equals new plus returned minus lapsed.
    """
    workspace = Workspace(spark, source_dir, **options)
    week_bounds = complete_week_bounds(workspace.history_start, workspace.today)
    return growth_accounting(
        workspace.user_events(), workspace.main_accounts(), *week_bounds
    )
