"""Churn model: the ML counterpart of the scorecard's rule-based retention risk.

Each organization active in the 30 days ending on a cutoff date is one example. It is labelled as
churned if it has no activity in the following 30 days.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log, log1p, when

from orgpulse.functions.basics import sum_if
from orgpulse.functions.scores import paid_arr
from orgpulse.learning.logistic import (
    INTERCEPT,
    Weights,
    count_outcomes,
    fit_logistic_regression,
    predict_probability,
    weights_to_dataframe,
)
from orgpulse.models.daily_activity import GRAIN, is_in_open_window
from orgpulse.periods import RECENT_DAYS, days_after, days_before
from orgpulse.sinks.scratch import materialize
from orgpulse.sinks.table import Table
from orgpulse.workspace import Workspace

FEATURES = (
    "log_days",
    "log_days_lately",
    "log_days_before",
    "log_events",
    "days_since_active",
)
SHORT_WINDOW_DAYS = 14
MAX_MODEL_AGE_DAYS = 7
FEATURE_WINDOW_DAYS = 2 * RECENT_DAYS
# Churn is rare and the features are correlated, so apply mild regularization.
L2_PENALTY = 10.0


def build_churn_examples(org_days: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels as of ``cutoff``. Only the ``churned`` label uses later data."""
    activity_date = col("activity_date")
    days_ago = datediff(lit(cutoff), activity_date)
    in_last_month = days_ago.between(0, RECENT_DAYS - 1)
    start = days_before(cutoff, FEATURE_WINDOW_DAYS - 1)
    end = days_after(cutoff, RECENT_DAYS)
    return (
        org_days.filter(activity_date.between(start, end))
        .groupBy("org_id")
        .agg(
            count_if(in_last_month).alias("active_days"),
            (F.max(activity_date) <= cutoff).alias("churned"),
            log(count_if(in_last_month)).alias("log_days"),
            log1p(count_if(days_ago.between(0, SHORT_WINDOW_DAYS - 1))).alias(
                "log_days_lately"
            ),
            log1p(count_if(days_ago >= RECENT_DAYS)).alias("log_days_before"),
            log(sum_if(in_last_month, "total_event_count")).alias("log_events"),
            F.min(when(in_last_month, days_ago)).alias("days_since_active"),
        )
        .filter(col("active_days") > 0)
    )


def fit_churn_weights(examples: DataFrame) -> Weights:
    """Fit the model weights, falling back to a smoothed churn rate if either class is missing."""
    examples = materialize(examples)
    num_churned, num_retained = count_outcomes(examples, "churned")
    if num_churned and num_retained:
        return fit_logistic_regression(examples, FEATURES, "churned", L2_PENALTY)
    return {INTERCEPT: math.log((num_churned + 1) / (num_retained + 1))}


def train_churn_model(
    model_table: Table, org_days: DataFrame, scoring_date: date
) -> None:
    """Fit and save weights using the latest examples with final labels before ``scoring_date``."""
    cutoff = days_before(scoring_date, RECENT_DAYS + 1)
    weights = fit_churn_weights(build_churn_examples(org_days, cutoff))
    model_table.replace(
        weights_to_dataframe(model_table.spark, weights),
        notes={"made_for": str(scoring_date)},
    )


def score_churn(model_table: Table, org_days: DataFrame, cutoff: date) -> DataFrame:
    """Return the examples as of ``cutoff`` with ``churn_probability`` from the saved model."""
    weights = dict(model_table.read().take(len(FEATURES) + 1))
    return build_churn_examples(org_days, cutoff).withColumn(
        "churn_probability", predict_probability(weights)
    )


def churn_risk_model(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save a churn model as of 30 days ago, and return its scores with actual outcomes.

    Neither training nor scoring uses later data, so the backtest has no data leakage.
    The model is saved separately from the one used by the watchlist.
    """
    workspace = Workspace(spark, source_dir, **options)
    model_table = workspace.tables.churn_trial_model
    org_days = _load_daily_event_counts(workspace)
    cutoff = days_before(workspace.today, RECENT_DAYS)
    train_churn_model(model_table, org_days, cutoff)
    scores = score_churn(model_table, org_days, cutoff)
    return scores.select("org_id", "active_days", "churned", "churn_probability")


def churn_watchlist(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return today's churn probability and ARR at risk for each active organization.

    Uses the saved model, retraining it if it is missing, future-dated or at least a week old.
    """
    workspace = Workspace(spark, source_dir, **options)
    model_table = workspace.tables.churn_model
    org_days = _load_daily_event_counts(workspace)
    model_date = date.fromisoformat(
        model_table.notes().get("made_for", str(workspace.today))
    )
    if (
        not model_table.exists()
        or not 0 <= (workspace.today - model_date).days < MAX_MODEL_AGE_DAYS
    ):
        train_churn_model(model_table, org_days, workspace.today)
    arr = col("current_arr")
    return workspace.with_context(
        score_churn(model_table, org_days, workspace.today)
    ).select(
        "org_id",
        "org_name",
        arr.alias("arr"),
        "active_days",
        "days_since_active",
        "churn_probability",
        (col("churn_probability") * paid_arr(arr)).alias("arr_at_stake"),
    )


def _load_daily_event_counts(workspace: Workspace) -> DataFrame:
    """Materialize the mart's event counts once, covering the lookback for training and scoring."""
    org_days = workspace.org_days().filter(
        is_in_open_window(workspace.today, 2 * RECENT_DAYS + FEATURE_WINDOW_DAYS)
    )
    return materialize(org_days.select(*GRAIN, "total_event_count"))
