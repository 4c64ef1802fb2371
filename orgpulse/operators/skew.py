"""Skew-aware joins for large tables, where one key may hold a large share of all rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from orgpulse.functions.basics import first_match
from orgpulse.sinks.scratch import freeing_shuffles

_ROWS_PER_SALT_BUCKET = 128
_SALT_BUCKETS_PER_PARTITION = 16
_BITMAP_WORDS = 1 << 21
# Up to this many keys, the ``prefilter_by_keys`` bitmap has a false positive rate of about 3%.
BITMAP_KEYS = 2 * _BITMAP_WORDS


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_size(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_task_count(df: DataFrame) -> float:
    """Return the estimated size of ``df`` divided by the maximum bytes read per task."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_size(df) / sql_conf.filesMaxPartitionBytes()


def repartition_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``key``, sorting within partitions first to improve shuffle compression.

    The partition count is fixed because compressed size is a poor predictor of memory use.
    """
    sorted_df = df.sortWithinPartitions(*key, *order_by)
    # Spark eliminates a sort that only feeds a join or an aggregate, unless a generator follows it.
    sorted_df = sorted_df.withColumn("_run", explode(lit([0]))).drop("_run")
    return sorted_df.repartition(get_shuffle_partitions(df.sparkSession), *key)


def join_broadcast_or_salted(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with ``join_salted``, unless ``right`` is small enough for Spark to broadcast."""
    if fits_broadcast(right):
        return left.join(right, list(key), how)
    return join_salted(left, right, key, by, how)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``left`` to ``right``, salting the hot keys of ``left``.

    The most frequent keys, up to twice the shuffle partition count, are salted with a hash of the
    ``by`` columns, and their ``right`` rows are replicated per salt. Any other key fills at most
    half an average partition. Finding the hot keys takes an extra pass over ``left``.
    """
    left, right, key = _salt_join_inputs(
        left, right, key, by, _salt_buckets_by_count(left, key)
    )
    return left.join(right, key, how).drop("_salt")


def join_clustered(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``join_broadcast_or_salted``, but pre-sort ``left`` so long, repeated keys compress.

    Only keys that would fill half an average partition are salted. If there are none, the shuffled
    result is partitioned by ``key``, so downstream per-key operations need no further shuffle.
    """
    if fits_broadcast(right):
        return left.join(right, list(key), how)
    left, right, key = _salt_join_inputs(
        left, right, key, by, _salt_buckets_by_share(left, key)
    )
    return repartition_by_key(left, key).join(right, key, how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, to reduce the shuffle of a later join.

    Matching rows are never dropped. The keys are broadcast as the non-zero words of a fixed-size
    bitmap. False positives increase as it fills; beyond a few hundred million keys it drops little.
    """
    key_hash = xxhash64(*key)
    return join_bitmap(df, key_hash, build_bitmap(keys_df, key_hash), "semi")


def prefilter_by_any_keys(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Like ``prefilter_by_keys``, but keep rows that may match any of ``key_dfs``, in one pass.

    Each of ``key_dfs`` is keyed by all of its columns.
    """
    flagged = df.withColumn("_found", lit(False))
    may_match = (col("_found") | col("_bits").isNotNull()).alias("_found")
    for keys_df in key_dfs:
        key_hash = xxhash64(*keys_df.columns)
        probed = join_bitmap(flagged, key_hash, build_bitmap(keys_df, key_hash), "left")
        flagged = probed.select(*df.columns, may_match)
    return flagged.filter("_found").drop("_found")


def anti_join_with_bitmap(
    left: DataFrame, right: DataFrame, key: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Anti join, shuffling only the ``left`` rows that a bitmap of ``right`` cannot rule out.

    Shuffled rows that turn out not to match are rebalanced by the ``together`` columns.
    """
    keys_df = right.select(*key)
    key_hash = xxhash64(*key)
    if fits_broadcast(keys_df):
        return left.join(keys_df, list(key), "anti").select(left.columns)
    bitmap = build_bitmap(keys_df, key_hash)
    false_positives = join_bitmap(left, key_hash, bitmap, "semi").join(
        keys_df, list(key), "anti"
    )
    if together:
        false_positives = false_positives.hint("rebalance", *together)
    return join_bitmap(left, key_hash, bitmap, "anti").unionByName(false_positives)


def build_bitmap(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the non-zero words of a fixed-size bitmap with a bit set for each row's hash."""
    word_index, bit_mask = _bitmap_position(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def join_bitmap(
    df: DataFrame, key_hash: Column, bitmap: DataFrame, how: str
) -> DataFrame:
    """Broadcast join ``bitmap`` to find rows whose bit is set (``semi``) or unset (``anti``)."""
    word_index, bit_mask = _bitmap_position(key_hash)
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, how)


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    return word_index, call_function("shiftleft", lit(1).cast("long"), bit_index)


def _estimated_size(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    num_buckets: Column | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join key, adding ``_salt`` unless ``num_buckets`` is None."""
    if num_buckets is None:
        return left, right, list(key)
    salted = left.withColumn("_salt", pmod(xxhash64(*by), num_buckets))
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_buckets - 1))
    )
    return salted, replicated, [*key, "_salt"]


def _salt_buckets_by_count(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the salt bucket count for each row's key, or None if no key needs salting."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.groupBy(expr(_key_hash_sql(key)))
        .count()
        .filter(col("count") > _ROWS_PER_SALT_BUCKET)
    )
    buckets_by_hash = {
        key_hash: min(
            1 << (count // _ROWS_PER_SALT_BUCKET).bit_length(), num_partitions
        )
        for key_hash, count in _collect_top_counts(counts, 2 * num_partitions)
    }
    return _salt_buckets_column(key, buckets_by_hash)


def _salt_buckets_by_share(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Like ``_salt_buckets_by_count``, but based on each key's share of all rows."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = df.select(expr(_key_hash_sql(key)).alias("hash")).rollup("hash").count()
    top_counts = dict(
        _collect_top_counts(
            counts.filter(col("count") > _ROWS_PER_SALT_BUCKET), 2 * num_partitions + 1
        )
    )
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    buckets_by_hash = {
        key_hash: 1
        << int(_SALT_BUCKETS_PER_PARTITION * count / avg_partition_rows).bit_length()
        for key_hash, count in top_counts.items()
        if count > avg_partition_rows / 2
    }
    return _salt_buckets_column(key, buckets_by_hash)


def _collect_top_counts(counts: DataFrame, limit: int) -> list[Row]:
    with freeing_shuffles(counts.sparkSession):
        return counts.orderBy(desc("count")).take(limit)


def _salt_buckets_column(
    key: Sequence[str], buckets_by_hash: dict[int, int]
) -> Column | None:
    hash_sql = _key_hash_sql(key)
    hashes_by_buckets = defaultdict(list)
    for key_hash, num_buckets in buckets_by_hash.items():
        hashes_by_buckets[num_buckets].append(f"{key_hash}L")
    cases = [
        (expr(f"{hash_sql} IN ({', '.join(hashes)})"), n)
        for n, hashes in hashes_by_buckets.items()
    ]
    return first_match(cases, 1) if cases else None


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64(`{'`, `'.join(key)}`)"
