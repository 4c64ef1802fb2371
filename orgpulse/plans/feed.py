"""Jobs that audit landed JSON Lines files, load them, and merge them into the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from orgpulse.functions.basics import sum_if
from orgpulse.functions.events import EXTRACTED_AT, is_flagged
from orgpulse.models.daily_activity import GRAIN
from orgpulse.operators.keys import diff_snapshots, join_snapshots
from orgpulse.plans.builds import ensure_daily_tables, refresh_dimensions
from orgpulse.plans.incremental import merge_new_feed_events, refresh_daily_activity
from orgpulse.sinks.scratch import materialize
from orgpulse.sources.feed import LOADED, loaded_events, parse_lines, rejected_lines
from orgpulse.workspace import Workspace

# Mart columns tracked for changes, mapped to their names in the report.
_TRACKED_COLUMNS = {
    "total_event_count": "event_count",
    "unique_user_count": "user_count",
    "ai_events": "ai_events",
}


def store_new_lines(work: Workspace, lines: DataFrame) -> None:
    """Parse new lines and append each to the raw events table or the quarantine table.

    Lines already stored by any loader are skipped, which makes this idempotent. The lookup reads
    only the stored files that overlap the input's range of file names and line numbers.
    """
    events = work.tables.feed_events
    quarantine = work.tables.feed_quarantine
    keys = list(events.key)
    if events.exists():
        bounds = lines.agg(
            *(array(F.min(name), F.max(name)).alias(name) for name in keys)
        ).first()
        existing = (
            events.read()
            .select(keys)
            .union(quarantine.read_or(lambda: lines.limit(0))[keys])
        )
        for name in keys:
            existing = existing.filter(col(name).between(*bounds[name]))
        lines = lines.join(existing, keys, "anti")
    parsed = materialize(parse_lines(lines))
    if not (quarantine.exists() and parsed.isEmpty()):
        events.append(work.without_erased_events(loaded_events(parsed)))
        quarantine.append(rejected_lines(parsed))


def load_new_feed_files(work: Workspace) -> None:
    """Ingest the lines of feed files that have not been processed yet."""
    new_files = work.unread_files("event_feed_lines", work.tables.feed_files)
    if new_files.count or not work.tables.feed_files.exists():
        store_new_lines(work, new_files.rows)
        work.tables.feed_files.append(new_files.listing)


def event_feed_load(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Load new lines and return every stored line's status, with its event if it was loaded."""
    work = Workspace(spark, source_dir, **options)
    load_new_feed_files(work)
    loaded = work.tables.feed_events.read().drop("file_name")
    rejected = work.tables.feed_quarantine.read().select(
        "line_id", col("reason").alias("status")
    )
    return (
        loaded.select(
            "line_id", lit(LOADED).alias("status"), *loaded.drop("line_id").columns
        )
        .withColumn("is_flagged", is_flagged())
        .drop("_airbyte_meta")
        .unionByName(rejected, allowMissingColumns=True)
    )


def audit_files(parsed: DataFrame, known_events: DataFrame) -> DataFrame:
    """Count each file's lines by status, and its distinct events as known or new."""
    uuid = col("uuid")
    event_stats = materialize(
        parsed.select("file_name", "delivery.*")
        .groupBy("file_name", "uuid")
        .agg(
            count("*").alias("lines"),
            count_if(is_flagged()).alias("flagged"),
            F.min(EXTRACTED_AT).alias("first"),
            F.max(EXTRACTED_AT).alias("last"),
        )
    )
    # If the feed is small, Spark applies the semi join while it scans the known events.
    known_ids = known_events.select(uuid).distinct().join(event_stats, "uuid", "semi")
    return (
        event_stats.join(known_ids.withColumn("known", lit(True)), "uuid", "left")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(uuid.isNotNull(), "lines").alias("loaded_lines"),
            sum_if(uuid.isNull(), "lines").alias("rejected_lines"),
            F.sum("flagged").alias("flagged_lines"),
            count("known").alias("known_events"),
            (count(uuid) - count("known")).alias("new_events"),
            F.min("first").alias("first_extracted_at"),
            F.max("last").alias("last_extracted_at"),
        )
    )


def event_feed_file_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Audit each landed file before merging, counting rejected lines and new and known events."""
    sources = Workspace(spark, source_dir, **options).sources
    return audit_files(
        parse_lines(sources.read("event_feed_lines")), sources.read("product_events")
    )


def event_feed_to_daily_mart(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge the landed lines into staging and the core mart, and report the changes.

    The report lists organization-days that were inserted or deleted, or whose event, user or AI
    count changed. The daily tables are built first if this is a new target.
    """
    work = Workspace(spark, source_dir, **options)
    refresh_dimensions(work)
    ensure_daily_tables(work)
    mart = work.tables.daily_activity
    old_version = mart.version()
    load_new_feed_files(work)
    refresh_daily_activity(work, merge_new_feed_events(work))
    dates = mart.dates_changed_since(old_version)
    joined = join_snapshots(
        mart.read(dates, old_version), mart.read(dates), GRAIN, _TRACKED_COLUMNS
    )
    return diff_snapshots(joined, _TRACKED_COLUMNS)
