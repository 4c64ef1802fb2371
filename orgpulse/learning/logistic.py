"""Logistic regression over a few feature columns, with the model stored as a dict of weights.

Uses Newton's method, with one aggregation over the training data per iteration. With few features
it converges to full precision in about six passes; MLlib's L-BFGS needs several times as many
and is less precise by a few digits.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, greatest, lit, log1p, when

INTERCEPT = "intercept"

Weights = dict[str, float]

_MAX_ITERATIONS = 100
# Convergence is quadratic: the error after a Newton step is about the square of the step size.
_STEP_TOLERANCE = 1e-6
# Loss increases below this factor are floating-point noise from a different summation order.
_LOSS_TOLERANCE_FACTOR = 1 + 1e-9


def count_outcomes(examples: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the positive and negative example counts for the boolean ``label_col``."""
    return tuple(examples.agg(count_if(label_col), count_if(~col(label_col))).first())


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Weights:
    """Fit an L2-regularized logistic regression. ``label_col`` must contain both classes.

    The weights minimise the summed log loss plus ``penalty`` times half the sum of the squared
    feature weights. The intercept is not penalised.
    """
    terms = [INTERCEPT, *feature_cols]
    ridge = np.diag([0.0, *[penalty] * len(feature_cols)])
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples, label_col, dict(zip(terms, candidate.tolist()))
        )
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss * _LOSS_TOLERANCE_FACTOR:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return dict(zip(terms, (weights + step).tolist()))
    raise RuntimeError(
        f"the weights for {label_col} did not settle in {_MAX_ITERATIONS} passes"
    )


def predict_probability(weights: Weights) -> Column:
    """Return the predicted probability. The input must have a column for every feature."""
    return 1 / (1 + exp(-_log_odds(weights)))


def weights_to_dataframe(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert the weights to a DataFrame with ``term`` and ``weight`` columns."""
    terms = pa.array(weights.keys(), pa.string())
    values = pa.array(weights.values(), pa.float64())
    return spark.createDataFrame(pa.table({"term": terms, "weight": values}))


def _term_column(term: str) -> Column:
    return lit(1.0) if term == INTERCEPT else col(term)


def _log_odds(weights: Weights) -> Column:
    return sum(_term_column(term) * weight for term, weight in weights.items())


def _compute_loss_and_derivatives(
    examples: DataFrame, label_col: str, weights: Weights
) -> list[np.ndarray]:
    """Compute the summed log loss, its gradient and its Hessian at ``weights``."""
    prob = col("_chance")
    neg_margin = col("_log_odds_against")
    error = prob - col(label_col).cast("double")
    variance = prob * (1 - prob)
    inputs = [_term_column(term) for term in weights]
    scored = examples.withColumns(
        {
            "_chance": predict_probability(weights),
            "_log_odds_against": when(col(label_col), -1).otherwise(1)
            * _log_odds(weights),
        }
    )
    sums = scored.agg(
        F.sum(greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))),
        array(*(F.sum(error * x) for x in inputs)),
        array(*(array(*(F.sum(variance * x * y) for y in inputs)) for x in inputs)),
    )
    return [np.array(value) for value in sums.first()]
