"""Per-key transforms for large tables that choose an execution strategy by key frequency."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from orgpulse.operators.skew import build_bitmap, join_bitmap, estimate_task_count
from orgpulse.sinks.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

_CROWD = 1 << 15


def settle_repeats(
    rows: DataFrame,
    key: Sequence[str],
    settle: Transform,
    alone: Transform = lambda rows: rows,
) -> DataFrame:
    """Apply the per-key transform ``settle``, with ``alone`` as its equivalent for unique keys.

    Only the key hashes are fully shuffled, to build a bitmap of duplicate keys. Rows outside the
    bitmap are guaranteed unique and are not shuffled. The rest are transformed once and written to
    a scratch table, so the result can be reread without a shuffle. As the bitmap fills, false
    positives send more unique rows down that path. ``rows`` is read several times, so it should be
    a plain scan. Input that fits in one task skips the extra passes, which are not worth the cost.
    """
    if estimate_task_count(rows) <= 1:
        return settle(rows)
    key_hash = xxhash64(*key)
    bitmap = _build_frequent_key_bitmap(1, rows, key_hash)
    resolved_duplicates = materialize(
        settle(join_bitmap(rows, key_hash, bitmap, "semi"))
    )
    return alone(join_bitmap(rows, key_hash, bitmap, "anti")).unionByName(
        resolved_duplicates
    )


def apply_with_skew_handling(
    rows: DataFrame, key: Sequence[str], default_fn: Transform, hot_key_fn: Transform
) -> DataFrame:
    """Apply a per-key transform, choosing between two equivalent implementations by key frequency.

    ``default_fn`` is cheaper but processes all rows of a key in one task, so an initial pass over
    ``rows`` detects hot keys and routes them to ``hot_key_fn``.
    """
    key_hash = xxhash64(*key)
    bitmap = _build_frequent_key_bitmap(_CROWD, rows, key_hash)
    if bitmap.isEmpty():
        return default_fn(rows)
    hot_key_results = hot_key_fn(join_bitmap(rows, key_hash, bitmap, "semi"))
    return default_fn(join_bitmap(rows, key_hash, bitmap, "anti")).unionByName(
        hot_key_results
    )


def _build_frequent_key_bitmap(
    threshold: int, rows: DataFrame, key_hash: Column
) -> DataFrame:
    frequent = (
        rows.groupBy(key_hash.alias("hash")).count().filter(col("count") > threshold)
    )
    return materialize(build_bitmap(frequent, col("hash")))
