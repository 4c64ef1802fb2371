"""Health scorecard: retention risk and readiness to act as a reference customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from orgpulse.functions import scores
from orgpulse.functions.times import calendar_months_between


def with_seats(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``seats``, each organization's user count, including deactivated users."""
    seats = users.groupBy(col("organization_id").alias("org_id")).agg(
        count("*").alias("seats")
    )
    return df.join(seats, "org_id", "left").fillna(0, ["seats"])


def compute_org_health(
    org_days: DataFrame, users: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute each organization's health score and its inputs over all the given mart rows.

    ``per`` lists additional grouping columns. The usage thresholds assume a 30-day month,
    regardless of how many days the input spans.
    """
    usage = org_days.groupBy("org_id", *per).agg(
        count("*").alias("active_days"),
        F.sum("unique_user_count").alias("user_days"),
        F.max("unique_user_count").alias("engagement_level"),
        F.sum("total_event_count").alias("event_count"),
        F.sum("ai_events").alias("ai_events"),
    )
    seat_days = col("seats") * col("active_days")
    health_score = scores.health_score(
        col("usage_component"), col("engagement_component")
    )
    return (
        with_seats(usage, users)
        .withColumn("mean_seat_utilisation", try_divide("user_days", seat_days))
        .withColumn("usage_component", scores.usage_points(col("active_days")))
        .withColumn(
            "engagement_component",
            scores.engagement_points(col("user_days"), seat_days),
        )
        .withColumn("health_score", health_score)
        .withColumn("retention_risk", scores.retention_risk(col("health_score")))
    )


def build_readiness_scorecard(health: DataFrame, today: date) -> DataFrame:
    """Build the scorecard from health scores enriched with organization attributes.

    Tenure is measured from the same start date for every organization.
    """
    score = col("health_score")
    arr = col("current_arr")
    tenure = calendar_months_between(lit(scores.TENURE_START), lit(today))
    return health.select(
        "org_id",
        "org_name",
        arr.alias("arr"),
        "engagement_level",
        score,
        scores.readiness_score(score, arr, tenure).alias("reference_readiness_score"),
        "retention_risk",
        scores.is_case_study_ready(score, arr).alias("case_study_ready"),
        "_loaded_at",
    )
