"""Weekly event volume forecast for each organization.

The forecast is a smoothed level times a scale factor. The level is an exponentially weighted mean
over the weeks since the organization's first event, computed on square roots to dampen spikes.
The decay and scale are tuned by backtesting on the history. They are tuned separately for each
number of consecutive inactive weeks, since an inactive organization rarely returns to its
previous level.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from orgpulse.functions.basics import sum_if
from orgpulse.functions.times import week_start
from orgpulse.periods import complete_week_bounds, days_after, days_before
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

HORIZON_WEEKS = 4
BASELINE_WEEKS = 4
# Backtest origins, in weeks before the forecast origin; each horizon ends within the history.
BACKTEST_OFFSETS = (HORIZON_WEEKS, HORIZON_WEEKS + 2, HORIZON_WEEKS + 4)
# Longer periods of inactivity are capped at this many weeks.
MAX_INACTIVE_WEEKS = 3

# Hyperparameter grid. The first value of each is the default when there is no backtest data.
WEEKLY_DECAYS = (0.9, 0.98, 0.75, 0.6)
SCALES = (1.0, 0.75, 0.5, 0.0)


def forecast(org_days: DataFrame, first_week: date, origin: date) -> DataFrame:
    """Forecast weekly events from ``origin`` (a Monday), using the history since ``first_week``."""
    backtest_origins = [days_before(origin, 7 * weeks) for weeks in BACKTEST_OFFSETS]
    horizon_end = days_after(origin, 7 * HORIZON_WEEKS - 1)
    daily_activity = org_days.filter(
        col("activity_date").between(first_week, horizon_end)
    )
    snapshots = materialize(
        _build_origin_snapshots(daily_activity, [origin, *backtest_origins])
    )
    best_params = _select_best_params(snapshots.filter(col("origin") < origin))
    return (
        snapshots.filter(col("origin") == origin)
        .join(best_params, "silent_weeks", "left")
        .fillna({"decay_no": 0, "scale": SCALES[0]})
        .select("*", posexplode("actuals").alias("weeks_ahead", "actual_events"))
        .select(
            "org_id",
            date_add("origin", 7 * col("weeks_ahead")).alias("week_start"),
            "actual_events",
            "baseline_events",
            F.round(_prediction(), 3).alias("forecast_events"),
        )
    )


def org_activity_forecast(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forecast the last four complete weeks from earlier history, alongside the actuals.

    ``baseline_events`` is the naive baseline: the mean of the four preceding weeks.
    """
    workspace = Workspace(spark, source_dir, **options)
    first_week, last_week = complete_week_bounds(
        workspace.history_start, workspace.today
    )
    return forecast(
        workspace.org_days(),
        first_week,
        days_before(last_week, 7 * (HORIZON_WEEKS - 1)),
    )


def _build_origin_snapshots(org_days: DataFrame, origins: list[date]) -> DataFrame:
    """Build point-in-time features and ``actuals`` per origin and organization seen before it."""
    # Week 0 starts at the origin, so historical weeks have negative offsets.
    week, events = col("week"), col("events")
    history_weeks = -F.min(week)

    def smoothed_level(decay: float) -> Column:
        weighted_sum = sum_if(week < 0, F.pow(lit(decay), -week - 1) * sqrt(events))
        total_weight = (1 - F.pow(lit(decay), history_weeks)) / (1 - decay)
        return F.pow(try_divide(weighted_sum, total_weight), 2)

    return (
        org_days.groupBy("org_id", week_start("activity_date").alias("week_start"))
        .agg(F.sum("total_event_count").alias("events"))
        .withColumn("origin", explode(lit(origins)))
        .withColumn("week", (datediff("week_start", "origin") / 7).cast("int"))
        .groupBy("org_id", "origin")
        .agg(
            history_weeks.alias("weeks_known"),
            least(F.min(when(week < 0, -week - 1)), lit(MAX_INACTIVE_WEEKS)).alias(
                "silent_weeks"
            ),
            array(*map(smoothed_level, WEEKLY_DECAYS)).alias("levels"),
            (sum_if(week.between(-BASELINE_WEEKS, -1), events) / BASELINE_WEEKS).alias(
                "baseline_events"
            ),
            array(*(sum_if(week == n, events) for n in range(HORIZON_WEEKS))).alias(
                "actuals"
            ),
        )
        .filter(col("weeks_known") > 0)
    )


def _select_best_params(backtests: DataFrame) -> DataFrame:
    """Select the decay and scale with the lowest absolute error for each inactivity duration."""
    abs_error = sum(
        F.abs(col("actuals")[n] - _prediction()) for n in range(HORIZON_WEEKS)
    )
    return (
        backtests.withColumn("decay_no", explode(lit(list(range(len(WEEKLY_DECAYS))))))
        .withColumn("scale", explode(lit(list(SCALES))))
        .groupBy("silent_weeks", "decay_no", "scale")
        .agg(F.round(F.sum(abs_error), 6).alias("error"))
        .groupBy("silent_weeks")
        .agg(F.min(struct("error", "decay_no", "scale")).alias("best"))
        .select("silent_weeks", "best.decay_no", "best.scale")
    )


def _prediction() -> Column:
    return col("scale") * get("levels", col("decay_no"))
