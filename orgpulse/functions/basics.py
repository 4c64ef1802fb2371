"""General-purpose column expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, try_divide, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def first_match(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Build a CASE WHEN from (condition, value) pairs; null conditions are treated as false."""
    first, *rest = cases
    result = when(*first)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, column(value))))


def round_decimal(value: Column, scale: int) -> Column:
    """Round a decimal ``value`` half up and cast it to the type used in the marts."""
    return F.round(value, scale).cast(f"decimal(18,{scale})")


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts, rounded to two decimal places.

    Uses decimal division because doubles round ties such as 201/200 the wrong way.
    """
    dtype = "decimal(18,0)"
    return round_decimal(
        try_divide(column(numerator).cast(dtype), column(denominator).cast(dtype)), 2
    )


def normalized(text: ColumnOrName) -> Column:
    """Lowercase and trim ``text`` so comparisons ignore case and surrounding spaces."""
    return lower(trim(text))
