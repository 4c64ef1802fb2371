"""Exact row numbers, ranks and quantiles for groups that are too large for one task.

A window over a segment or a whole table would sort all its rows in a single task. These operators
range-partition the rows instead. Each partition is numbered independently and then offset by the
total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orgpulse.functions.basics import ColumnOrName
from orgpulse.sinks.scratch import materialize


def with_range_id(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order`` and add the ascending partition id as ``_range``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def with_running_total(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of ``weight`` for each group.

    ``order`` must have no ties within a group. Null is a valid group key.
    """
    # Wrap the group in a struct so it works as a join key even if it is null or has no columns.
    group_key = struct(lit(0).alias("_all"), *group)
    weighted = df.withColumns({"_group": group_key, "_weight": weight})
    partitioned = with_range_id(weighted, [*group, *order])
    window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_range",
            (F.sum("_weight").over(window.orderBy("_range")) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(window).alias("group_total"),
        )
    )
    local_total = F.sum("_weight").over(
        Window.partitionBy("_group", "_range").orderBy(*order)
    )
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumn("running_total", col("_offset") + local_total)
        .drop("_group", "_range", "_weight", "_offset")
    )


def with_row_number(
    df: DataFrame, output: str, order: Sequence[ColumnOrName], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ``order`` within each ``group``, or globally by default."""
    numbered = with_running_total(df, group, order, lit(1))
    return numbered.withColumnRenamed("running_total", output).drop("group_total")


def cumulative_distribution(
    df: DataFrame, group: Sequence[str], column: str
) -> DataFrame:
    """Return cumulative counts per group and distinct value, for computing ranks and quantiles.

    ``copies`` counts rows equal to the value, ``running_total`` rows less than or equal to it, and
    ``group_total`` all rows with a non-null value. Nulls are counted only in ``copies``.
    """
    counts = df.groupBy(*group, column).agg(count("*").alias("copies"))
    weight = when(col(column).isNotNull(), col("copies")).otherwise(0)
    return with_running_total(counts, group, [column], weight)


def percentile_of(column: str, percent: int) -> Column:
    """Aggregate a cumulative distribution to its nearest-rank percentile at ``percent``."""
    reaches_percentile = 100 * col("running_total") >= percent * col("group_total")
    return F.min(when(reaches_percentile, col(column)))


def median_of(column: str) -> Column:
    """Aggregate a cumulative distribution to its median, averaging the middle two if needed."""
    upper = F.min(when(2 * col("running_total") > col("group_total"), col(column)))
    return (percentile_of(column, 50) + upper) / 2


def percent_rank_from_distribution() -> Column:
    """Return the percent rank of a cumulative distribution row, or 0 for a single-row group."""
    rows_below = col("running_total") - col("copies")
    return rows_below / greatest(col("group_total") - 1, lit(1))
