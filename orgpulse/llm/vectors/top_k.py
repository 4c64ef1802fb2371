"""Exact top-k inner-product search over shards, each indexed with a ball tree.

The shards form a ring, and each query starts at a shard chosen by hashing its id. In each round it
searches several times as many shards as it has so far, using its current k-th result as a
threshold. The threshold prunes the trees and keeps a round's output per query near ``k`` times the
growth factor, regardless of the shard count. Nothing is broadcast: blocks of queries are cogrouped
with shards, and both are bounded in size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from orgpulse.llm.tasks import repartition_and_group
from orgpulse.llm.vectors.arrow import as_matrix, is_finite
from orgpulse.llm.vectors.ball_tree import NO_ID, NO_SCORE, BallTree, TopKSearch
from orgpulse.operators.keys import first_per_key, top_n_per_key
from orgpulse.sinks.scratch import materialize, scratch_scope

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_GROWTH_FACTOR = 16
_MIN_SHARD_ROWS = 512


def quantize(vectors_df: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` computed as ``floor(embedding * scale)``.

    Drops rows with a null id, vectors that are null or contain a null or non-finite component, and
    vectors whose norm is so large that a score could overflow 64 bits. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = (
        vectors_df.select(col("vec_id").cast("long"), scaled.alias("vector"))
        .filter(col("vec_id").isNotNull() & is_finite(col("vector")))
        .filter(squared_norm < 2.0**63)
        .select("vec_id", transform("vector", lambda x: floor(x)).alias("vector"))
    )
    return first_per_key(valid_df, ["vec_id"], [col("vector")])


def find_top_k_by_inner_product(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    shard_rows: int = 16384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by smaller id, and a
    query never matches its own id. With fewer than ``k`` candidates all are returned, and an empty
    input gives an empty result. Shorter vectors are treated as zero-padded. A task holds about
    ``shard_rows`` candidates and ``block_rows`` queries; neither setting affects the result.
    """
    spark = queries_df.sparkSession
    with scratch_scope() as materialize_result:
        candidates_df = materialize(candidates_df.select("vec_id", "vector"))
        queries_df = materialize(
            queries_df.select(col("vec_id").alias("query_id"), "vector")
        )
        num_candidates = candidates_df.count()
        num_queries = queries_df.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_candidates // _MIN_SHARD_ROWS
        )
        num_shards = max(math.ceil(num_candidates / shard_rows), parallelism, 1)

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return pa.table(
                _search_shard(shard, block, k), names=["query_id", "vec_id", "score"]
            )

        top_k_df, start_step = (
            spark.createDataFrame([], f"{_MATCH_SCHEMA}, rank int").limit(0),
            0,
        )
        while start_step < num_shards:
            end_step = min(max(start_step * _GROWTH_FACTOR, 1), num_shards)
            num_blocks = 1 + num_queries * (end_step - start_step) // (
                num_shards * block_rows
            )
            sharded_df = candidates_df.withColumn(
                "shard", _hash_bucket("vec_id", num_shards)
            )
            probes_df = _with_score_thresholds(queries_df, top_k_df, k).withColumn(
                "step", _explode_range(start_step, end_step)
            )
            query_bucket = pmod(xxhash64("query_id"), num_shards * num_blocks)
            partition_cols = {
                "shard": (query_bucket + col("step")) % num_shards,
                "block": floor(query_bucket / num_shards),
            }
            matches_df = (
                repartition_and_group(
                    sharded_df.withColumn("block", _explode_range(0, num_blocks)),
                    "shard",
                    "block",
                )
                .cogroup(
                    repartition_and_group(
                        probes_df.withColumns(partition_cols), "shard", "block"
                    )
                )
                .applyInArrow(search, _MATCH_SCHEMA)
                .unionByName(top_k_df.drop("rank"))
            )
            ranked_df = top_n_per_key(
                matches_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
            )
            top_k_df, start_step = (
                materialize_result if end_step == num_shards else materialize
            )(ranked_df), end_step
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def _hash_bucket(col_name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col_name), num_buckets)


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start).cast("long"), lit(end - 1)))


def _with_score_thresholds(
    queries_df: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    return queries_df.join(
        top_k_df.filter(col("rank") == k), "query_id", "left"
    ).select(
        "query_id",
        "vector",
        coalesce("score", lit(NO_SCORE)).alias("floor_score"),
        coalesce("vec_id", lit(NO_ID)).alias("floor_id"),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> list[np.ndarray]:
    if not (len(shard) and len(block)):
        return [np.empty(0, np.int64)] * 3
    points = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"], points.shape[1])[:, : points.shape[1]]
    thresholds = np.column_stack(
        [block["floor_score"].to_numpy(), block["floor_id"].to_numpy()]
    )
    tree = BallTree(points, shard["vec_id"].to_numpy())
    return list(
        TopKSearch(tree, queries, block["query_id"].to_numpy(), thresholds, k).results()
    )
