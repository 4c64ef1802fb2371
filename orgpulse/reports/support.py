"""Support issue volume and response times per organization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, when

from orgpulse.functions.json_objects import with_json_values
from orgpulse.functions.times import seconds_between
from orgpulse.models.daily_activity import is_in_closed_window
from orgpulse.models.staging import map_events, stage_with_properties
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.periods import RECENT_DAYS
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

OPENED = "issue:opened"
REPLIED = "issue:replied"
RESOLVED = "issue:resolved"


def support_load(issue_events: DataFrame) -> DataFrame:
    """Compute issue counts and mean time to first reply and resolution per organization.

    Issues are keyed by ``org_id`` and ``issue_no``. Replies and resolutions only count at or after
    the first open event; ``out_of_order_issues`` counts issues that have an earlier event.
    """
    issue_keys = ["org_id", "issue_no"]
    event_time = col("timestamp")
    opened_at = col("opened_at")
    parsed_events = materialize(
        with_json_values(issue_events, "properties", issue_no="number").select(
            *issue_keys, "event", event_time
        )
    ).filter(col("issue_no").isNotNull())
    first_opened_at = F.min(event_time).alias("opened_at")
    opened_issues = (
        parsed_events.filter(col("event") == OPENED)
        .groupBy(issue_keys)
        .agg(first_opened_at)
    )

    def minutes_to_first(event_name: str) -> Column:
        is_eligible = (col("event") == event_name) & (event_time >= opened_at)
        return F.min(when(is_eligible, seconds_between(opened_at, event_time))) / 60

    return (
        join_broadcast_or_salted(
            parsed_events, opened_issues, issue_keys, by=["timestamp"]
        )
        .groupBy(issue_keys)
        .agg(
            minutes_to_first(REPLIED).alias("to_reply"),
            minutes_to_first(RESOLVED).alias("to_resolve"),
            bool_or(event_time < opened_at).alias("is_out_of_order"),
        )
        .groupBy("org_id")
        .agg(
            count("*").alias("opened_issues"),
            count("to_reply").alias("answered_issues"),
            count("to_resolve").alias("resolved_issues"),
            count_if("is_out_of_order").alias("out_of_order_issues"),
            avg("to_reply").alias("mean_minutes_to_reply"),
            avg("to_resolve").alias("mean_minutes_to_resolve"),
        )
    )


def org_support_load(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report issues opened in the last 30 days and their response times per organization."""
    workspace = Workspace(spark, source_dir, **options)
    is_issue_event = col("event").isin(OPENED, REPLIED, RESOLVED)
    staged_events = stage_with_properties(workspace.deliveries(), is_issue_event)
    recent = staged_events.filter(
        is_issue_event & is_in_closed_window(workspace.today, RECENT_DAYS)
    )
    return support_load(map_events(recent, workspace.users(), "properties"))
