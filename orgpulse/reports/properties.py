"""Reports based on the JSON properties of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from orgpulse.functions.basics import first_match, sum_if
from orgpulse.functions.events import is_suggestion
from orgpulse.functions.json_objects import explode_json_keys, with_json_values
from orgpulse.models.staging import stage_with_properties
from orgpulse.operators.ranking import cumulative_distribution, percentile_of
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

LATENCY_PERCENTILES = (50, 95, 99)


def profile_properties(events: DataFrame) -> DataFrame:
    """Count events by category, property key and value type.

    Parsing costs several times as much as grouping, so JSON strings are deduplicated first.
    """
    no_key_cases = [(col("is_missing"), "missing"), (col("is_object"), "empty")]
    property_counts = materialize(
        events.groupBy("event_category", "properties")
        .agg(count("*").alias("copies"))
        .withColumn("is_missing", col("properties").isNull())
        .transform(explode_json_keys, "properties")
        .groupBy(
            "event_category",
            col("json_key").alias("property_key"),
            coalesce("json_type", first_match(no_key_cases, "invalid")).alias(
                "value_type"
            ),
        )
        .agg(
            F.sum("copies").alias("event_count"),
            sum_if(col("is_first"), "copies").alias("counted_once"),
        )
    )
    totals = property_counts.groupBy("event_category").agg(
        F.sum("counted_once").alias("events")
    )
    return (
        property_counts.join(totals, "event_category")
        .withColumn("share_of_category", col("event_count") / col("events"))
        .drop("counted_once", "events")
    )


def event_property_profile(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Profile the property keys and value types in each event category.

    Events without keys are counted under a null key as ``missing``, ``empty`` or ``invalid``.
    """
    deliveries = Workspace(spark, source_dir, **options).deliveries()
    return profile_properties(stage_with_properties(deliveries, lit(True)))


def latency_percentiles(suggestions: DataFrame) -> DataFrame:
    """Compute suggestion counts and latency percentiles by event name and model."""
    latency_ms = regexp_extract("latency_ms", r"^\d+$", 0).try_cast("long")
    parsed = with_json_values(
        suggestions, "properties", model="string", latency_ms="number"
    )
    return (
        cumulative_distribution(
            parsed.withColumn("latency", latency_ms), ["event", "model"], "latency"
        )
        .groupBy("event", "model")
        .agg(
            F.sum("copies").alias("event_count"),
            F.max("group_total").alias("timed_events"),
            *(
                percentile_of("latency", p).alias(f"p{p}_ms")
                for p in LATENCY_PERCENTILES
            ),
        )
    )


def ai_response_latency(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report exact latency percentiles for AI suggestions by event name and model.

    Percentiles only include suggestions whose ``latency_ms`` is a non-negative JSON integer.
    """
    deliveries = Workspace(spark, source_dir, **options).deliveries()
    event_filter = is_suggestion(col("event"))
    return latency_percentiles(
        stage_with_properties(deliveries, event_filter).filter(event_filter)
    )
