"""Scheduler entry points: the daily run, the weekly run and the full build."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from orgpulse.functions.basics import coalesce_zero
from orgpulse.operators.ranking import with_row_number
from orgpulse.plans import builds
from orgpulse.quality import suites
from orgpulse.quality.checks import evaluate_all, summarize
from orgpulse.workspace import Workspace


def daily_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild and check staging, both dimensions and the core mart, and summarize each model.

    Tables are written to ``target_dir``, timestamped and checked as of ``today``. A source schema
    mismatch aborts the run. Failed checks do not: they are counted in the result, and the details
    are written to ``daily_check_results``.
    """
    work = Workspace(spark, source_dir, **options)
    work.sources.validate()
    builds.build_staged_events(work)
    builds.build_users(work, check_key=False)
    builds.build_organizations(work, check_key=False)
    builds.build_daily_activity(work, check_key=False)
    check_daily_tables(work)
    return summarize(work.tables.daily_checks.read())


def check_daily_tables(work: Workspace) -> None:
    results = evaluate_all([*suites.staging_checks(work), *suites.mart_checks(work)])
    work.tables.daily_checks.replace(results)


def refresh_scorecards(work: Workspace) -> None:
    """Build only the weekly models, and store their check results."""
    builds.build_adoption(work)
    builds.build_readiness(work)
    work.tables.weekly_checks.replace(evaluate_all(suites.scorecard_checks(work)))


def weekly_run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Refresh and check both scorecards, and return them joined and ranked by readiness.

    Existing daily tables are not modified; they are built first if this is a new target.
    """
    work = Workspace(spark, source_dir, **options)
    builds.ensure_daily_tables(work)
    refresh_scorecards(work)
    adoption = work.tables.adoption.read().select(
        "org_id", "ai_tickets_pct", "effective_adoption_score", "adoption_tier"
    )
    readiness = work.tables.readiness.read().drop("engagement_level", "_loaded_at")
    scorecards = readiness.join(adoption, "org_id", "left")
    order_by = [desc("reference_readiness_score"), "org_id"]
    return (
        with_row_number(scorecards, "readiness_position", order_by)
        .select("org_id", "readiness_position", *scorecards.columns[1:])
        .orderBy("readiness_position")
    )


def full_build(work: Workspace, build_id: str | None = None) -> DataFrame:
    """Build the staged events, the core mart and both scorecards, and report on each.

    Each model's commit records the ``build_id``, which defaults to today's date. A rerun with the
    same id reuses completed models and builds the rest. Once one model is rebuilt, all subsequent
    models are rebuilt too.
    """
    build_id = build_id or work.today.isoformat()
    tables = work.tables
    steps = [
        (tables.staged_events, builds.build_staged_events, count("*")),
        (
            tables.daily_activity,
            builds.build_daily_activity,
            coalesce_zero(F.sum("total_event_count")),
        ),
        (
            tables.adoption,
            builds.build_adoption,
            coalesce_zero(F.sum("ai_event_count")),
        ),
        (tables.readiness, builds.build_readiness, lit(None).cast("long")),
    ]
    builds.refresh_dimensions(work)
    can_reuse, summaries = True, []
    for table, build, event_count in steps:
        can_reuse = can_reuse and table.notes().get("build_id") == build_id
        if not can_reuse:
            build(work, build_id=build_id)
        summaries.append(
            table.read().agg(
                lit(table.name).alias("model"),
                lit("reused" if can_reuse else "built").alias("action"),
                count("*").alias("row_count"),
                event_count.alias("event_count"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def resumable_build(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build all four main models, resuming any interrupted build from the same day."""
    return full_build(Workspace(spark, source_dir, **options))
