"""Compute the probability of success from each state of an absorbing Markov chain.

The probabilities ``x`` solve ``x - P x = b``, where ``P`` is the transition matrix and ``b`` holds
the one-step success probabilities. Fixed-point iteration would need one pass per step of the
longest likely walk. GMRES (Saad and Schultz, 1986) optimally combines all previous iterations, so
a slowly converging cycle adds only one or two. Every vector is stored as a DataFrame column; only
inner products are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    zip_with,
)

from orgpulse.functions.basics import coalesce_zero, sum_if
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize, scratch_scope

TOLERANCE = 1e-12
MAX_ITERATIONS = 400
_ITERATIONS_PER_RESTART = 80


class ConvergenceError(RuntimeError):
    """Raised when the solver does not reach the tolerance within the iteration limit."""


def compute_success_probability(
    counts: DataFrame, most_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each ``state`` with its ``success`` probability over walks of any length.

    ``counts`` holds the number of ``times`` each transition from ``state`` to ``next_state``
    occurred. A null ``next_state`` marks the end of a walk, with the outcome in ``succeeded``.
    Every walk must terminate. States with no path to success get exactly 0.
    """
    with scratch_scope() as persist_result:
        transitions = _collapse_deterministic_transitions(
            _transition_probabilities(counts)
        )
        is_success = col("next_state").isNull() & col("succeeded")
        states = transitions.groupBy("state").agg(
            lit(0.0).alias("success"), sum_if(is_success, "chance").alias("residual")
        )
        (error,) = states.agg(sqrt(coalesce_zero(F.sum(col("residual") ** 2)))).first()
        max_error = TOLERANCE * error
        for completed in range(0, most_passes, _ITERATIONS_PER_RESTART):
            iterations = min(_ITERATIONS_PER_RESTART, most_passes - completed)
            states, error = _run_gmres_cycle(states, transitions, iterations, max_error)
            if error <= max_error:
                return persist_result(states.select("state", "success"))
        raise ConvergenceError(
            f"a residual of {error:.1e} is left after {most_passes} passes"
        )


def _transition_probabilities(counts: DataFrame) -> DataFrame:
    # Drop self-loops: they delay absorption but do not change the outcome.
    outgoing = counts.filter(~col("state").eqNullSafe(col("next_state")))
    totals = outgoing.groupBy("state").agg(F.sum("times").alias("total"))
    return join_broadcast_or_salted(
        outgoing, totals, ["state"], by=["next_state"]
    ).select(
        "state",
        "next_state",
        "succeeded",
        (col("times") / col("total")).alias("chance"),
    )


def _collapse_deterministic_transitions(df: DataFrame) -> DataFrame:
    """Bypass states with one outgoing transition. Each iteration halves a chain of such states."""
    while True:
        df = materialize(df)
        shortcuts = df.filter(col("chance") == 1).select(
            col("state").alias("next_state"),
            struct("next_state", "succeeded").alias("then"),
        )
        joined = join_broadcast_or_salted(
            df, shortcuts, ["next_state"], by=["state"], how="left"
        )
        if joined.filter(col("then").isNotNull()).isEmpty():
            return df
        target = coalesce("then", struct("next_state", "succeeded")).alias("onward")
        df = joined.select("state", "chance", target).select(
            "state", "onward.*", "chance"
        )


def _run_gmres_cycle(
    states: DataFrame, transitions: DataFrame, iterations: int, max_error: float
) -> tuple[DataFrame, float]:
    """Run one GMRES cycle; return ``states`` with updated ``success``, and the ``residual`` norm.

    ``basis`` gains one orthogonal vector per iteration. ``hessenberg`` holds the coefficients of
    ``v - P v`` in that basis for every basis vector ``v`` except the latest.
    """
    df = states.select("state", "success", array("residual").alias("basis"))
    gram = np.zeros((iterations, iterations))
    hessenberg = np.zeros((iterations + 1, iterations))
    for k in range(iterations):
        df, size = materialize(_with_matrix_vector_product(df, transitions, k)), k + 1
        products = (
            _inner_products(vector, size) for vector in (f"basis[{k}]", "image")
        )
        basis_products, image_products = df.agg(*products).first()
        gram[k, :size] = gram[:size, k] = basis_products
        norms = np.sqrt(np.diag(gram)[:size])
        e1 = np.eye(size)[0]
        weights = np.linalg.lstsq(norms[:, None] * hessenberg[:size, :k], norms * e1)[0]
        residual = e1 - hessenberg[:size, :k] @ weights
        error = float(np.linalg.norm(norms * residual))
        if error <= max_error or size == iterations:
            break
        hessenberg[:size, k] = np.linalg.solve(gram[:size, :size], image_products)
        hessenberg[size, k] = norms[k]
        next_vector = (
            col("image") - _linear_combination(hessenberg[:size, k])
        ) / float(norms[k])
        df = df.select(
            "state", "success", array_append("basis", next_vector).alias("basis")
        )
    solution = (col("success") + _linear_combination(np.append(weights, 0))).alias(
        "success"
    )
    return (
        df.select("state", solution, _linear_combination(residual).alias("residual")),
        error,
    )


def _with_matrix_vector_product(
    df: DataFrame, transitions: DataFrame, index: int
) -> DataFrame:
    vector = col("basis")[index]
    values = df.select(col("state").alias("next_state"), vector.alias("value"))
    product = (
        join_broadcast_or_salted(transitions, values, ["next_state"], by=["state"])
        .groupBy("state")
        .agg(F.sum(col("chance") * col("value")).alias("image"))
    )
    return df.join(product, "state", "left").withColumn(
        "image", vector - coalesce_zero("image")
    )


def _inner_products(vector: str, size: int) -> Column:
    """Return an aggregate expression for the inner product of ``vector`` with each basis vector."""
    return expr(
        f"array({', '.join(f'nvl(sum(basis[{n}] * {vector}), 0)' for n in range(size))})"
    )


def _linear_combination(weights: np.ndarray) -> Column:
    terms = zip_with("basis", lit(weights), lambda entry, weight: entry * weight)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
