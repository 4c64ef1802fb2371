"""Reports relating recurring revenue to customer health, activity and AI adoption."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from orgpulse.functions.basics import sum_if
from orgpulse.functions.scores import paid_arr
from orgpulse.models.accounts import main_accounts, with_organization
from orgpulse.models.adoption import aggregate_ai_usage, score_adoption
from orgpulse.models.change_logs import apply_changes, get_current_rows
from orgpulse.models.daily_activity import is_in_open_window, is_in_closed_window
from orgpulse.models.readiness import compute_org_health
from orgpulse.operators.keys import join_null_safe, join_snapshots
from orgpulse.operators.ranking import cumulative_distribution, median_of
from orgpulse.periods import QUARTER_DAYS, RECENT_DAYS, days_before
from orgpulse.sources.tables import Sources
from orgpulse.workspace import Workspace

STRONG_ADOPTION_TIERS = ("Champion", "Adopter")


def revenue_by_risk(accounts: DataFrame, health: DataFrame) -> DataFrame:
    """Aggregate paying customers' ARR by segment and retention risk."""
    risk = coalesce("retention_risk", lit("Unscored")).alias("retention_risk")
    segment_arr = F.sum("total_arr").over(Window.partitionBy("account_segment"))
    return (
        accounts.filter("is_paying_customer")
        .join(health, "org_id", "left")
        .groupBy("account_segment", risk)
        .agg(
            count("*").alias("org_count"),
            F.sum("current_arr").alias("total_arr"),
            _unrounded_mean("health_score").alias("mean_health_score"),
        )
        .select(
            "account_segment",
            "retention_risk",
            "org_count",
            "total_arr",
            (col("total_arr") / segment_arr).alias("share_of_segment_arr"),
            "mean_health_score",
        )
    )


def arr_at_risk(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report ARR by segment and retention risk. Paying customers with no score are ``Unscored``."""
    workspace = Workspace(spark, source_dir, **options)
    return revenue_by_risk(workspace.main_accounts(), workspace.health())


def find_dormant_customers(
    accounts: DataFrame,
    organizations: DataFrame,
    daily_activity: DataFrame,
    today: date,
) -> DataFrame:
    """Return paying customers never active, or inactive for over 30 days, as of ``today``."""
    activity_date = col("activity_date")
    last_active = col("last_active_date")
    org_activity = daily_activity.groupBy("org_id").agg(
        F.max(when(activity_date <= today, activity_date)).alias("last_active_date"),
        bool_or(is_in_open_window(today, QUARTER_DAYS)).alias("is_scored"),
    )
    return (
        with_organization(accounts.filter("is_paying_customer"), organizations)
        .join(org_activity, "org_id", "left")
        .filter(last_active.isNull() | (last_active < days_before(today, RECENT_DAYS)))
        .select(
            "org_id",
            "org_name",
            col("current_arr").alias("arr"),
            last_active,
            datediff(lit(today), last_active).alias("days_silent"),
            coalesce("is_scored", lit(False)).alias("in_scorecard"),
        )
    )


def dormant_paying_customers(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report paying customers inactive in the last 30 days, including those never active."""
    workspace = Workspace(spark, source_dir, **options)
    return find_dormant_customers(
        workspace.main_accounts(),
        workspace.organizations(),
        workspace.org_days(),
        workspace.today,
    )


def find_expansion_targets(adoption: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return paying organizations in the strong adoption tiers, with their segment's median ARR."""
    paying_accounts = accounts.filter("is_paying_customer")
    medians = (
        cumulative_distribution(paying_accounts, ["account_segment"], "current_arr")
        .groupBy("account_segment")
        .agg(median_of("current_arr").alias("segment_median_arr"))
    )
    strong_adopters = adoption.filter(col("adoption_tier").isin(*STRONG_ADOPTION_TIERS))
    return join_null_safe(
        strong_adopters.join(paying_accounts, "org_id"), medians, ["account_segment"]
    ).select(
        "org_id",
        "org_name",
        "account_segment",
        "arr",
        "effective_adoption_score",
        "adoption_tier",
        "segment_median_arr",
        greatest(col("segment_median_arr") - col("arr"), lit(0.0)).alias(
            "arr_headroom"
        ),
    )


def ai_expansion_targets(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report upsell targets: strong AI adopters and their ARR headroom to the segment median."""
    workspace = Workspace(spark, source_dir, **options)
    return find_expansion_targets(workspace.adoption(), workspace.main_accounts())


def count_tier_transitions(
    mapped_events: DataFrame, accounts: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count organizations and sum their ARR by adoption tier transition between two dates.

    Both dates are scored in one pass by assigning each event to every window that contains it.
    """
    score_date = col("score_date")
    windowed_events = (
        mapped_events.filter(
            is_in_closed_window(from_date, RECENT_DAYS)
            | is_in_closed_window(to_date, RECENT_DAYS)
        )
        .withColumn("score_date", explode(lit([from_date, to_date])))
        .filter(datediff(score_date, "activity_date").between(0, RECENT_DAYS))
    )

    def value_as_of(as_of_date: date, col_name: str) -> Column:
        return F.max(when(score_date == as_of_date, col(col_name)))

    score_col = "effective_adoption_score"
    return (
        score_adoption(aggregate_ai_usage(windowed_events, per=["score_date"]))
        .groupBy("org_id")
        .agg(
            coalesce(value_as_of(from_date, "adoption_tier"), lit("None")).alias(
                "from_tier"
            ),
            coalesce(value_as_of(to_date, "adoption_tier"), lit("None")).alias(
                "to_tier"
            ),
            (value_as_of(to_date, score_col) - value_as_of(from_date, score_col)).alias(
                "score_change"
            ),
        )
        .join(accounts, "org_id", "left")
        .groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("org_count"),
            F.sum(paid_arr(col("current_arr"))).alias("total_arr"),
            _unrounded_mean("score_change").alias("mean_score_change"),
        )
    )


def adoption_tier_moves(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report organization counts and ARR by AI adoption tier transition over the last 30 days."""
    workspace = Workspace(spark, source_dir, **options)
    from_date = days_before(workspace.today, RECENT_DAYS)
    return count_tier_transitions(
        workspace.mapped_events(), workspace.main_accounts(), from_date, workspace.today
    )


def main_accounts_before_and_after(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return the main accounts before and after applying the change log to the CRM snapshot."""
    snapshot = sources.read("crm_accounts")
    merged = get_current_rows(apply_changes(snapshot, sources.read("account_updates")))
    return main_accounts(snapshot), main_accounts(merged)


def revenue_bridge(old_accounts: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """Aggregate ARR movements by segment between two snapshots of the main accounts."""
    opening = paid_arr(col("old.current_arr"))
    closing = paid_arr(col("new.current_arr"))
    is_retained = (opening > 0) & (closing > 0)
    return (
        join_snapshots(
            old_accounts, new_accounts, ["org_id"], ["account_segment", "current_arr"]
        )
        .filter((opening > 0) | (closing > 0))
        .groupBy(coalesce("old", "new")["account_segment"].alias("account_segment"))
        .agg(
            F.sum(opening).alias("opening_arr"),
            sum_if(opening == 0, closing).alias("new_arr"),
            sum_if(is_retained & (closing > opening), closing - opening).alias(
                "expansion_arr"
            ),
            sum_if(is_retained & (closing < opening), opening - closing).alias(
                "contraction_arr"
            ),
            sum_if(closing == 0, opening).alias("churned_arr"),
            F.sum(closing).alias("closing_arr"),
        )
    )


def arr_bridge(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each segment's ARR bridge from the CRM snapshot to the end of its change log.

    Closing ARR = opening ARR + new business + expansion - contraction - churn. Customers are
    attributed to their original segment.
    """
    sources = Workspace(spark, source_dir, **options).sources
    return revenue_bridge(*main_accounts_before_and_after(sources))


def revenue_outcomes(workspace: Workspace) -> DataFrame:
    """Return paying customers' health as of 30 days ago, with their previous and current ARR.

    ``arr`` comes from the CRM snapshot. ``later_arr`` reflects the change log and is 0 for
    customers who no longer pay.
    """
    old_accounts, new_accounts = main_accounts_before_and_after(workspace.sources)
    paying_accounts = old_accounts.filter("is_paying_customer").select(
        "org_id", col("current_arr").alias("arr")
    )
    in_window = is_in_closed_window(
        days_before(workspace.today, RECENT_DAYS), QUARTER_DAYS
    )
    return (
        compute_org_health(workspace.org_days().filter(in_window), workspace.users())
        .join(paying_accounts, "org_id")
        .join(new_accounts.select("org_id", "current_arr"), "org_id", "left")
        .withColumn("later_arr", paid_arr(col("current_arr")))
        .drop("current_arr")
    )


def outcomes_by_risk(outcomes: DataFrame) -> DataFrame:
    """Summarize churn, contraction, expansion and net ARR retention by retention risk."""
    arr_before = col("arr")
    arr_after = col("later_arr")
    return outcomes.groupBy("retention_risk").agg(
        count("*").alias("org_count"),
        count_if(arr_after == 0).alias("churned_orgs"),
        count_if((arr_after > 0) & (arr_after < arr_before)).alias("contracted_orgs"),
        count_if(arr_after > arr_before).alias("expanded_orgs"),
        F.sum(arr_before).alias("arr_before"),
        F.sum(arr_after).alias("arr_after"),
        (F.sum(arr_after) / F.sum(arr_before)).alias("net_retention"),
    )


def risk_versus_arr_outcome(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Backtest last month's retention risk against subsequent churn and growth in the CRM."""
    return outcomes_by_risk(revenue_outcomes(Workspace(spark, source_dir, **options)))


def _unrounded_mean(decimal_column: str) -> Column:
    """Compute the mean as a double, since Spark's decimal ``avg`` adds only four decimal places."""
    return try_divide(F.sum(decimal_column).cast("double"), count(decimal_column))
