"""Partition vectors into overlapping clusters of bounded size.

Oversized shards are split recursively with k-means, so the full set of centroids never has to be
collected in one place. At each split a vector is assigned to the nearest cluster (``HOME``),
replicated to the second nearest (``OVERLAP``), and routed as a query to every other cluster whose
boundary is within a margin of it (``VISITOR``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orgpulse.llm.arrays import mix64, combine_hashes
from orgpulse.llm.tasks import repartition_and_group
from orgpulse.llm.vectors.arrow import as_matrix
from orgpulse.llm.vectors.flat_graph import score_centroids, fit_centroids
from orgpulse.operators.keys import top_n_per_key
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize

HOME, OVERLAP, VISITOR = range(3)

_MAX_CHILDREN = 64
# Each split fits its centroids on this many shard members, then assigns all rows.
_SAMPLE_ROWS = 1000
_ROWS_PER_TASK = 8192
# Breaks ties between equidistant centroids, but is too small to override a real difference.
_JITTER = 1e-13


def cluster_shards(points_df: DataFrame, shard_rows: int, margin: float) -> DataFrame:
    """Return every shard assignment of each point: ``vec_id``, ``shard`` and ``role``.

    ``points_df`` has ``vec_id``, a unit ``vector`` and a ``group``; groups never share a shard. No
    shard has more than ``shard_rows`` members, excluding ``VISITOR`` rows. ``margin`` is a distance
    in any direction, so it is divided by ``sqrt(dimensions)`` for its component across a boundary.
    """
    assignments_df = points_df.select(
        "vec_id", "vector", col("group").alias("shard"), lit(HOME).alias("role")
    )
    while True:
        oversized_df = materialize(
            assignments_df.groupBy("shard")
            .agg(
                count_if(col("role") != VISITOR).alias("members"),
                count("*").alias("rows"),
            )
            .filter(col("members") > shard_rows)
            .select(
                "shard",
                ceil(4 * col("members") / shard_rows).alias("children"),
                ceil(col("rows") / _ROWS_PER_TASK).alias("parts"),
            )
        )
        if oversized_df.isEmpty():
            return assignments_df.drop("vector")
        assignments_df = materialize(
            _split_oversized_shards(assignments_df, oversized_df, margin)
        )


def _split_oversized_shards(
    assignments_df: DataFrame, oversized_df: DataFrame, margin: float
) -> DataFrame:
    joined_df = join_broadcast_or_salted(
        assignments_df, oversized_df, ["shard"], ["vec_id"], "left"
    )
    to_split_df = joined_df.filter(col("children").isNotNull())
    row_hash = xxhash64("vec_id", "shard")
    members_df = to_split_df.filter(col("role") != VISITOR)
    centroids_df = (
        repartition_and_group(
            top_n_per_key(members_df, ["shard"], [row_hash], _SAMPLE_ROWS, "draw"),
            "shard",
        )
        .applyInArrow(
            _fit_shard_centroids, "shard string, parts long, centres array<double>"
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    reassigned_df = (
        repartition_and_group(
            to_split_df.withColumn("part", pmod(row_hash, col("parts"))),
            "shard",
            "part",
        )
        .cogroup(repartition_and_group(centroids_df, "shard", "part"))
        .applyInArrow(
            lambda points, centroid_table: _assign_child_shards(
                points, centroid_table, margin
            ),
            "vec_id long, vector array<double>, shard string, role int",
        )
    )
    return (
        joined_df.filter(col("children").isNull())
        .select(*assignments_df.columns)
        .unionByName(reassigned_df)
    )


def _fit_shard_centroids(sample: pa.Table) -> pa.Table:
    num_clusters = min(sample["children"][0].as_py(), _MAX_CHILDREN)
    centroids = fit_centroids(as_matrix(sample.sort_by("draw")["vector"]), num_clusters)
    return sample.select(["shard", "parts"])[:1].append_column(
        "centres", [[centroids.ravel()]]
    )


def _assign_child_shards(
    points: pa.Table, centroid_table: pa.Table, margin: float
) -> pa.Table:
    vectors = as_matrix(points["vector"])
    roles = points["role"].to_numpy()
    centroids = as_matrix(centroid_table["centres"]).reshape(-1, vectors.shape[1])
    parent_shard = points["shard"][0].as_py()
    all_rows = np.arange(len(points))
    salts = np.arange(len(centroids)) + _MAX_CHILDREN * len(parent_shard)
    noise = (
        combine_hashes(
            mix64(points["vec_id"].to_numpy().view(np.uint64))[:, None], salts
        )
        / 2.0**64
    )
    scores = score_centroids(vectors, centroids) + _JITTER * noise
    nearest, second_nearest = np.argsort(-scores, axis=1)[:, :2].T

    centroid_distances = np.array(
        [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
    )
    score_gaps = scores[all_rows, nearest, None] - scores
    is_assigned = (
        score_gaps
        <= centroid_distances[nearest] * margin / np.sqrt(vectors.shape[1])
        + 2 * _JITTER
    )
    is_assigned[all_rows, second_nearest] |= roles == HOME
    new_roles = np.full(scores.shape, VISITOR, np.int32)
    new_roles[all_rows, second_nearest] = np.where(roles == HOME, OVERLAP, VISITOR)
    new_roles[all_rows, nearest] = roles

    row_idx, child_idx = np.nonzero(is_assigned)
    shards = pc.binary_join_element_wise(
        parent_shard, pa.array(child_idx).cast(pa.string()), "/"
    )
    reassigned = points.select(["vec_id", "vector"]).take(row_idx)
    return reassigned.append_column("shard", shards).append_column(
        "role", pa.array(new_roles[is_assigned])
    )
