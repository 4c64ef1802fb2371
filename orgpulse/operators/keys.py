"""Key-based operators: top N per key, null-safe joins, snapshot diffs and key validation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from orgpulse.functions.basics import first_match


class KeyViolationError(ValueError):
    """Raised when a table has duplicate or null keys."""


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a hot key
    shuffles at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join key."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Full outer join two snapshots, packing ``columns`` into the structs ``old`` and ``new``.

    A struct is null if the key is missing from that snapshot. The join is null-safe.
    """
    key_struct = struct(*key).alias("_key")
    values = struct(*columns)
    return (
        old.select(key_struct, values.alias("old"))
        .join(new.select(key_struct, values.alias("new")), "_key", "full")
        .select("_key.*", "old", "new")
    )


def diff_snapshots(joined: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
    """Return the changed rows of a ``join_snapshots`` result with their ``change_type``.

    ``output_names`` maps each column to report to the name in ``old_<name>`` and ``new_<name>``.
    """
    change_types = [(col("old").isNull(), "inserted"), (col("new").isNull(), "deleted")]
    values = {
        f"{side}_{name}": col(side)[column]
        for column, name in output_names.items()
        for side in ("old", "new")
    }
    return (
        joined.filter(~col("old").eqNullSafe(col("new")))
        .withColumns({"change_type": first_match(change_types, "updated"), **values})
        .drop("old", "new")
    )


def validate_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``KeyViolationError`` unless ``key`` is unique and its first column is never null."""
    key_counts = df.groupBy(*key).agg(count("*").alias("rows"))
    violations = key_counts.filter((col("rows") > 1) | col(key[0]).isNull()).take(3)
    if violations:
        raise KeyViolationError(
            f"{table_name} has a repeated or null key: {[row.asDict() for row in violations]}"
        )
