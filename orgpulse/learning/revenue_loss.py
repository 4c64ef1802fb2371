"""Revenue loss model that provides evidence for the health score's hand-tuned weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, log10

from orgpulse.functions.basics import coalesce_zero
from orgpulse.learning.logistic import (
    count_outcomes,
    fit_logistic_regression,
    weights_to_dataframe,
)
from orgpulse.periods import QUARTER_DAYS
from orgpulse.reports.revenue import revenue_outcomes
from orgpulse.sinks.scratch import materialize
from orgpulse.workspace import Workspace

FEATURES = ("usage", "engagement", "ai_share", "size")
# The ARR at which the size feature is 0.
TYPICAL_ARR = 100_000


def build_revenue_loss_examples(outcomes: DataFrame) -> DataFrame:
    """Return each paying customer's features and a ``lost`` label for a later drop in ARR."""
    return outcomes.select(
        (col("active_days") / (QUARTER_DAYS + 1)).alias("usage"),
        least(coalesce_zero("mean_seat_utilisation"), lit(1.0)).alias("engagement"),
        (col("ai_events") / col("event_count")).alias("ai_share"),
        log10(col("arr") / TYPICAL_ARR).alias("size"),
        (col("later_arr") < col("arr")).alias("lost"),
    )


def fit_revenue_loss_weights(examples: DataFrame) -> DataFrame:
    """Fit weights that minimise the summed log loss plus half the squared feature weights (L2)."""
    examples = materialize(examples)
    num_lost, num_retained = count_outcomes(examples, "lost")
    weights = (
        fit_logistic_regression(examples, FEATURES, "lost", penalty=1.0)
        if num_lost and num_retained
        else {}
    )
    return weights_to_dataframe(examples.sparkSession, weights).withColumns(
        {
            "case_count": lit(num_lost + num_retained).cast("long"),
            "loss_count": lit(num_lost).cast("long"),
        }
    )


def arr_loss_weights(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Fit a model of last month's ARR losses on usage, engagement, AI share and size.

    The weights are log odds per unit of each feature, so a negative weight means a lower risk of
    loss. No weights are fitted unless some customers lost revenue and some did not.
    """
    return fit_revenue_loss_weights(
        build_revenue_loss_examples(
            revenue_outcomes(Workspace(spark, source_dir, **options))
        )
    )
