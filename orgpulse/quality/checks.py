"""Declarative data quality checks, evaluated together for each model."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from orgpulse.functions.basics import coalesce_zero
from orgpulse.operators.repeated_keys import settle_repeats

REPORT_COLUMNS = ("model", "check_name", "column_name", "failures", "passed")


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails if ``violation`` is true, and passes if it is false or null."""

    name: str
    column: str
    violation: Column


@dataclass(frozen=True)
class CheckSuite:
    """The checks for one model: a uniqueness check on ``key``, plus row-level checks.

    If ``is_cheap_to_reread`` is set, keys are compared by hash first to reduce the shuffle.
    """

    model: str
    key: Sequence[str]
    row_checks: Sequence[RowCheck]
    is_cheap_to_reread: bool = False


def rule(name: str, column: str, condition: Column) -> RowCheck:
    """Check that a custom ``condition`` holds, reporting failures under ``column``."""
    return RowCheck(name, column, ~condition)


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, col(column).isNull())


def accepted_values(column: str, values: Iterable[str]) -> RowCheck:
    """Check that the column is null or one of ``values``."""
    return RowCheck("accepted_values", column, ~col(column).isin(*values))


def accepted_range(column: str, min_value: Any, max_value: Any) -> RowCheck:
    """Check that the column is null or between ``min_value`` and ``max_value``, inclusive."""
    return RowCheck(
        "accepted_range", column, ~col(column).between(min_value, max_value)
    )


def evaluate(suite: CheckSuite, df: DataFrame) -> DataFrame:
    """Return one row per check with its ``failures``, whether it ``passed``, and the ``row_count``.

    Row checks count failing rows, and the uniqueness check counts duplicated keys. Nulls are not
    treated as duplicates in a single-column key, but compare as equal in a composite key.
    """
    failure_cols = [f"failures_{index}" for index in range(len(suite.row_checks))]
    key_counts = _counts_per_key(suite, df, failure_cols)
    is_duplicate = col("copies") > 1
    key_check = "unique_combination"
    if len(suite.key) == 1:
        is_duplicate = is_duplicate & col(suite.key[0]).isNotNull()
        key_check = "unique"
    totals = key_counts.agg(
        coalesce_zero(F.sum("copies")).alias("row_count"),
        count_if(is_duplicate).alias("repeated_keys"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in failure_cols),
    )

    def build_result(check_name: str, column: str, failure_col: str) -> Column:
        return _check_label(suite, check_name, column).withField(
            "failures", col(failure_col)
        )

    results = [
        build_result(key_check, ",".join(suite.key), "repeated_keys"),
        *(
            build_result(c.name, c.column, name)
            for c, name in zip(suite.row_checks, failure_cols)
        ),
    ]
    return totals.select(inline(array(*results)), "row_count").withColumn(
        "passed", col("failures") == 0
    )


def evaluate_all(models: Iterable[tuple[CheckSuite, DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, (evaluate(suite, df) for suite, df in models))


def summarize(results: DataFrame) -> DataFrame:
    """Return each model's row count, number of checks and number of failed checks."""
    return results.groupBy("model", "row_count").agg(
        count("*").alias("checks"), count_if(~col("passed")).alias("failed_checks")
    )


def failing_rows(suite: CheckSuite, df: DataFrame) -> DataFrame:
    """Return one row per row-level violation, identified by first key column and activity date."""
    labels = [
        when(c.violation, _check_label(suite, c.name, c.column))
        for c in suite.row_checks
    ]
    has_violation = reduce(
        lambda a, b: a | b, (check.violation for check in suite.row_checks)
    )
    day = (
        col("activity_date")
        if "activity_date" in df.columns
        else lit(None).cast("date")
    )
    return df.filter(has_violation).select(
        inline(array_compact(array(*labels))),
        col(suite.key[0]).alias("row_id"),
        day.alias("activity_date"),
    )


def _counts_per_key(
    suite: CheckSuite, df: DataFrame, failure_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row count as ``copies``, and its row check failures as ``failure_cols``."""
    violations = {
        name: check.violation for name, check in zip(failure_cols, suite.row_checks)
    }

    def count_per_key(df: DataFrame) -> DataFrame:
        failures = (count_if(expr).alias(name) for name, expr in violations.items())
        return df.groupBy(*suite.key).agg(count("*").alias("copies"), *failures)

    def count_per_row(df: DataFrame) -> DataFrame:
        failures = (
            coalesce_zero(expr.cast("long")).alias(name)
            for name, expr in violations.items()
        )
        return df.select(*suite.key, lit(1).alias("copies"), *failures)

    if suite.is_cheap_to_reread:
        return settle_repeats(df, suite.key, count_per_key, count_per_row)
    return count_per_key(df)


def _check_label(suite: CheckSuite, check_name: str, column: str) -> Column:
    return struct(
        lit(suite.model).alias("model"),
        lit(check_name).alias("check_name"),
        lit(column).alias("column_name"),
    )
