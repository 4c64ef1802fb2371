"""Backfill weekly adoption scorecard runs, each using only the data available at the time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, lit

from orgpulse.functions.basics import first_match
from orgpulse.functions.times import date_of, timestamp_literal
from orgpulse.models import staging
from orgpulse.models.adoption import (
    build_adoption_scorecard,
    aggregate_ai_usage,
    score_adoption,
)
from orgpulse.models.daily_activity import is_in_open_window
from orgpulse.operators.keys import first_per_key
from orgpulse.operators.repeated_keys import settle_repeats
from orgpulse.periods import RECENT_DAYS, days_before, run_time
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

WEEKLY_RUNS = 5


def recent_events_as_of_runs(
    deliveries: DataFrame, run_days: Sequence[date]
) -> DataFrame:
    """Return the recent staged events as of each ``run_day``. ``run_days`` must be ascending.

    Raw events are staged once for all runs. Deliveries of an event that first become visible to
    the same run are deduplicated by precedence. The selected version stays valid until a later
    run sees another.
    """
    known_from = col("known_from")
    run_day = col("run_day")
    first_run = first_match(
        [(staging.is_extracted_by(day), day) for day in run_days], None
    )
    extracted = staging.drop_soft_deleted(deliveries).filter(
        staging.is_extracted_by(run_days[-1])
    )
    is_relevant = is_in_open_window(run_days[0], RECENT_DAYS) | (
        known_from > run_days[0]
    )
    superseded_on = lead(known_from).over(
        Window.partitionBy("uuid").orderBy(known_from)
    )
    last_run = lit(run_days[-1])

    def stage_versions(
        versions: DataFrame, known_through: Column = last_run
    ) -> DataFrame:
        relevant = staging.classify_events(versions).filter(is_relevant)
        return relevant.withColumn("known_through", known_through)

    def resolve_duplicates(duplicates: DataFrame) -> DataFrame:
        versions = first_per_key(
            duplicates, ["uuid", "known_from"], staging.delivery_precedence()
        )
        return stage_versions(versions, coalesce(date_sub(superseded_on, 1), last_run))

    return (
        settle_repeats(
            extracted.withColumn("known_from", first_run),
            ["uuid"],
            resolve_duplicates,
            stage_versions,
        )
        .withColumn("run_day", explode(lit(list(run_days))))
        .filter(run_day.between(known_from, col("known_through")))
        .filter(col("activity_date") >= date_sub(run_day, RECENT_DAYS))
    )


def build_historical_scorecards(work: Workspace, run_days: Sequence[date]) -> DataFrame:
    """Build the scorecard rows for each of ``run_days``; ``_loaded_at`` identifies the run."""
    recent_events = recent_events_as_of_runs(work.deliveries(), run_days)
    usage = aggregate_ai_usage(
        staging.map_events(recent_events, work.users(), "run_day"), per=["run_day"]
    )
    loaded_at_cases = [
        (col("run_day") == day, timestamp_literal(run_time(day))) for day in run_days
    ]
    scored = work.with_context(score_adoption(usage))
    return build_adoption_scorecard(
        scored.withColumn("_loaded_at", first_match(loaded_at_cases, None))
    )


def ai_adoption_weekly_upsert(
    spark: SparkSession, source_dir: str, runs: int = WEEKLY_RUNS, **options
) -> DataFrame:
    """Upsert the last ``runs`` weekly adoption runs in order, and return the stored scorecard.

    Each organization keeps the row from the last run that scored it; ``_loaded_at`` shows its age.
    """
    work = Workspace(spark, source_dir, **options)
    run_days = [
        days_before(work.today, 7 * weeks_ago) for weeks_ago in reversed(range(runs))
    ]
    scorecards = materialize(build_historical_scorecards(work, run_days))
    for day in run_days:
        work.tables.adoption.upsert(scorecards.filter(date_of("_loaded_at") == day))
    return work.tables.adoption.read()
