"""Publish the marts and a customer overview as plain Parquet for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from orgpulse.functions.basics import sum_if
from orgpulse.models.daily_activity import GRAIN, is_in_closed_window
from orgpulse.operators.keys import validate_key
from orgpulse.periods import RECENT_DAYS
from orgpulse.reports.advocacy import assign_reference_tiers
from orgpulse.sinks.editions import CURRENT, new_edition
from orgpulse.workspace import Workspace

OVERVIEW = "customer_overview"


def dashboard_publish(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the core mart, both scorecards and a customer overview as one edition.

    The tables are published to ``published/current`` in the target, where any Parquet reader sees
    only the latest complete edition. Returns the overview, read back from that location.
    """
    work = Workspace(spark, source_dir, **options)
    publish_edition(work, work.staged_events())
    return spark.read.parquet(f"{work.tables.published}/{CURRENT}/{OVERVIEW}")


def publish_edition(work: Workspace, staged: DataFrame) -> None:
    """Rebuild and publish all four tables from the same staged events to keep them consistent."""
    tables, usage = work.tables, work.usage(staged)
    with new_edition(work.spark, tables.published) as draft_dir:

        def write_and_reload(
            name: str, df: DataFrame, partition_by: str | None = None
        ) -> DataFrame:
            df.write.parquet(f"{draft_dir}/{name}", partitionBy=partition_by)
            return work.spark.read.schema(df.schema).parquet(f"{draft_dir}/{name}")

        mart_table = tables.daily_activity
        mart_rows = mart_table.arranged(work.mart_rows_of_usage(usage))
        mart = write_and_reload(mart_table.name, mart_rows, mart_table.partition_by)
        validate_key(mart, GRAIN, f"the published {mart_table.name}")
        adoption = write_and_reload(tables.adoption.name, work.adoption_of(usage))
        readiness = write_and_reload(tables.readiness.name, work.readiness_of(mart))
        write_and_reload(OVERVIEW, customer_overview(work, mart, adoption, readiness))


def customer_overview(
    work: Workspace, mart: DataFrame, adoption: DataFrame, readiness: DataFrame
) -> DataFrame:
    """Return one row per organization found in the product, the CRM or the mart."""
    day = col("activity_date")
    is_recent = is_in_closed_window(work.today, RECENT_DAYS)
    activity = mart.groupBy("org_id").agg(
        F.max(when(day <= work.today, day)).alias("last_active_date"),
        count_if(is_recent).alias("active_days"),
        sum_if(is_recent, "total_event_count").alias("event_count"),
    )
    orgs = (
        work.organizations()
        .select("organization_id", "name")
        .toDF("org_id", "org_name")
    )
    health_cols = ["health_score", "retention_risk", "reference_tier"]
    ai_cols = ["effective_adoption_score", "adoption_tier"]
    return (
        orgs.join(work.main_accounts(), "org_id", "full")
        .join(activity, "org_id", "full")
        .join(
            assign_reference_tiers(readiness).select("org_id", *health_cols),
            "org_id",
            "left",
        )
        .join(adoption.select("org_id", *ai_cols), "org_id", "left")
        .withColumnRenamed("current_arr", "arr")
        .select(
            *orgs.columns,
            "account_segment",
            "arr",
            *health_cols,
            *ai_cols,
            *activity.columns[1:],
        )
        .fillna(0, ["active_days", "event_count"])
    )
