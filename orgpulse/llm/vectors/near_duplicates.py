"""Detect near-duplicate embeddings using a flat neighbour graph with robust pruning.

1. Vectors with exactly the same direction are collapsed into one weighted point, as are the
   members of a very large group of near-duplicates that provably have the same links.
2. The points of each label are partitioned into overlapping cluster shards, and each shard builds
   a graph. A point's adjacency list is the union of its lists from all its shards.
3. Each point runs a range search in its home shard, in shards with a nearby boundary, and in
   shards that one of its own edges leads to. Every match is verified in double precision.
4. A sample is searched by brute force. If recall is too low, the search is retried with a larger
   beam and margin.

Each pair is counted only once, in whichever of its two home shards sorts last. A shard returns link
counts and a spanning forest, so a group of near-duplicates is never output as all of its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orgpulse.functions.basics import coalesce_zero
from orgpulse.llm.arrays import mix64, counts_to_offsets, build_spanning_edges
from orgpulse.llm.tasks import repartition_and_group, list_array, ship_package
from orgpulse.llm.vectors.arrow import as_matrix, is_finite
from orgpulse.llm.vectors.flat_graph import FlatGraph
from orgpulse.llm.vectors.hot_groups import identity, collapse_hot_groups
from orgpulse.llm.vectors.shards import HOME, VISITOR, cluster_shards
from orgpulse.operators.components import connected_components_by_min_node
from orgpulse.operators.keys import first_per_key
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize, scratch_scope

_MAX_ATTEMPTS = 4
_QUERY_BATCH_SIZE = 512


class LowRecallError(RuntimeError):
    """Raised when recall against brute force is still too low after the last search attempt."""


@dataclass(frozen=True)
class GraphSearchConfig:
    """Tuning parameters for the graph search.

    A task holds up to ``shard_rows`` members and about ``visitor_rows`` queries from other shards.
    ``margin`` is how far past a shard boundary a point searches, in standard deviations of how far
    a link at the threshold would cross it. ``audit_rows`` points are compared with all others by
    brute force. Dense groups of ``pool_rows`` or more are collapsed before the search.
    """

    shard_rows: int = 2048
    visitor_rows: int = 8192
    pool_rows: int = 4096
    degree: int = 16
    beam: int = 24
    margin: float = 1.5
    audit_rows: int = 1024
    min_recall: float = 0.9


def find_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float,
    config: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link vectors with the same ``label`` and an ``embedding`` cosine of at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether it has that id) and the run's ``audited_recall``.

    A vector has no links if its label is null, or if it is null, zero or contains a null or
    non-finite component. Vectors of different dimensions never link. Rows are deduplicated by id,
    keeping the smallest label and vector, and rows with a null id are dropped. Other columns are
    ignored. An empty input gives an empty result.
    """
    with scratch_scope() as materialize_result:
        normalized_df = materialize(_normalize_vectors(vectors_df))
        normalized_df = collapse_hot_groups(normalized_df, min_cosine, config.pool_rows)
        representative = min_by(struct("vec_id", "group", "vector"), "vec_id")
        points_df = materialize(
            normalized_df.where(col("vector").isNotNull())
            .groupBy("point")
            .agg(representative.alias("first"), count("*").alias("weight"))
            .select("point", "first.*", "weight")
        )
        ground_truth_df = _sample_ground_truth(points_df, min_cosine, config.audit_rows)
        for _ in range(_MAX_ATTEMPTS):
            links_df = materialize(
                _search_neighbours(points_df.drop("point"), min_cosine, config)
            )
            link_counts_df = links_df.groupBy("vec_id").agg(
                F.sum("links").alias("links")
            )
            recall = _estimate_recall(ground_truth_df, link_counts_df)
            if recall >= config.min_recall:
                break
            config = replace(
                config, beam=2 * config.beam, margin=2 * config.margin + 0.5
            )
        else:
            raise LowRecallError(
                f"recall is {recall:.3f} after {_MAX_ATTEMPTS} ever wider searches"
            )

        forest_df = links_df.where(col("partner").isNotNull()).select(
            "vec_id", "partner"
        )
        point_results_df = (
            points_df.join(link_counts_df, "vec_id", "left")
            .join(
                connected_components_by_min_node(forest_df).toDF("vec_id", "component"),
                "vec_id",
                "left",
            )
            .select(
                "point",
                (coalesce_zero("links") + col("weight") - 1).alias("n_links"),
                coalesce("component", "vec_id").alias("component_id"),
            )
        )
        joined_df = join_broadcast_or_salted(
            normalized_df, point_results_df, ["point"], ["vec_id"], "left"
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize_result(
            joined_df.select(
                "vec_id",
                coalesce_zero("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
                lit(recall).alias("audited_recall"),
            )
        )


def _normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return each id's ``group``, unit ``vector`` (null if it cannot link) and ``point`` key."""
    raw_df = vectors_df.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        "label",
        col("embedding").cast("array<double>").alias("raw"),
    )
    can_link = col("label").isNotNull() & is_finite(col("raw")) & (col("largest") > 0)
    # Divide by the largest component first so that the squares do not overflow or underflow.
    scaled = when(can_link, transform("raw", lambda x: x / col("largest")))
    norm = sqrt(aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x))
    return (
        first_per_key(
            raw_df, ["vec_id"], [asc_nulls_last("label"), asc_nulls_last("raw")]
        )
        .withColumn("largest", greatest(array_max("raw"), -array_min("raw")))
        .withColumn("scaled", scaled)
        .withColumn("lengths", array_repeat(norm, size("scaled")))
        .select(
            "vec_id",
            concat_ws(":", F.hex(col("label").cast("string")), size("raw")).alias(
                "group"
            ),
            zip_with("scaled", "lengths", lambda x, norm: x / norm).alias("vector"),
        )
        .withColumn("point", identity("group", "vector"))
    )


def _search_neighbours(
    points_df: DataFrame, min_cosine: float, config: GraphSearchConfig
) -> DataFrame:
    """Return ``vec_id`` rows with a partial ``links`` count or a spanning-forest ``partner``."""
    radius = np.sqrt(2 - 2 * min_cosine)
    assignments_df = cluster_shards(
        points_df, config.shard_rows, config.margin * radius
    )
    home_shards_df = assignments_df.where(col("role") == HOME).select(
        "vec_id", col("shard").alias("home")
    )
    points_df = points_df.drop("group").join(home_shards_df, "vec_id")
    members_df = (
        assignments_df.where(col("role") != VISITOR)
        .drop("role")
        .join(points_df, "vec_id")
    )
    shard_adjacency_df = materialize(
        repartition_and_group(members_df, "shard").applyInArrow(
            lambda shard: _build(shard, min_cosine, config),
            "vec_id long, neighbours array<long>, leads_to array<string>",
        )
    )
    merged_adjacency_df = shard_adjacency_df.groupBy("vec_id").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )
    probes_df = materialize(
        assignments_df.select("vec_id", "shard")
        .union(shard_adjacency_df.select("vec_id", explode("leads_to")))
        .join(home_shards_df, "vec_id")
        .where(col("shard") >= col("home"))
        .distinct()
    )
    partition_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / config.visitor_rows).alias("parts")
    )
    graphs_df = (
        members_df.join(merged_adjacency_df, "vec_id")
        .join(partition_counts_df, "shard")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    cross_shard_probes_df = probes_df.where(col("shard") != col("home")).drop("home")
    cross_shard_queries_df = (
        join_broadcast_or_salted(
            cross_shard_probes_df, partition_counts_df, ["shard"], ["vec_id"]
        )
        .join(points_df, "vec_id")
        .withColumn("part", pmod(xxhash64("vec_id", "shard"), col("parts")))
    )
    return (
        repartition_and_group(graphs_df, "shard", "part")
        .cogroup(repartition_and_group(cross_shard_queries_df, "shard", "part"))
        .applyInArrow(
            lambda shard, queries: _find_shard_edges(
                shard, queries, min_cosine, config.beam
            ),
            "vec_id long, links long, partner long",
        )
    )


def _shuffle_deterministically(table: pa.Table) -> pa.Table:
    """Return the rows in a pseudorandom order that is independent of the input order."""
    return table.take(np.argsort(mix64(table["vec_id"].to_numpy().view(np.uint64))))


def _build(shard: pa.Table, min_cosine: float, config: GraphSearchConfig) -> pa.Table:
    """Build the graph and return each member's neighbours and the home shards of those in range."""
    shard = _shuffle_deterministically(shard)
    graph = FlatGraph.build(as_matrix(shard["vector"]), config.degree, config.beam)
    is_edge = graph.edges != graph.none
    in_range = is_edge & (graph.cosines(graph.vectors[:-1], graph.edges) >= min_cosine)

    def collect_neighbour_values(col_name: str, edge_mask: np.ndarray) -> pa.Array:
        values = shard[col_name].take(graph.edges[edge_mask]).combine_chunks()
        return list_array(values, counts_to_offsets(edge_mask.sum(axis=1)))

    columns = [
        shard["vec_id"],
        collect_neighbour_values("vec_id", is_edge),
        collect_neighbour_values("home", in_range),
    ]
    return pa.table(columns, names=["vec_id", "neighbours", "leads_to"])


def _find_shard_edges(
    shard: pa.Table, cross_shard_queries: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    """Link the shard's home points to cross-shard queries and, in part 0 only, to each other."""
    shard = _shuffle_deterministically(shard)
    nodes = pd.Index(shard["vec_id"].to_numpy())
    vectors = as_matrix(shard["vector"])

    def get_node_indices(ids: pa.ChunkedArray) -> np.ndarray:
        return nodes.get_indexer(ids.to_numpy()) % (len(nodes) + 1)

    degrees = pc.list_value_length(shard["neighbours"]).to_numpy()
    adjacency_lists = list_array(
        get_node_indices(pc.list_flatten(shard["neighbours"])),
        counts_to_offsets(degrees),
    )
    edges = np.sort(as_matrix(adjacency_lists, 1, len(nodes)), axis=1)
    graph = FlatGraph(
        vectors, edges[:, : max((edges < len(nodes)).sum(axis=1).max(), 1)]
    )
    is_home = pc.equal(shard["home"], shard["shard"]).to_numpy()
    home_points = shard.filter(is_home)

    def find_verified_links(queries: pa.Table) -> np.ndarray:
        query_vectors = as_matrix(queries["vector"])
        matches = graph.range_search(
            query_vectors, get_node_indices(queries["vec_id"]), min_cosine, beam
        )
        matches = matches[:, is_home]
        match_idx = np.ix_(matches.any(axis=1), matches.any(axis=0))
        matches[match_idx] &= (
            query_vectors[match_idx[0][:, 0]] @ vectors[is_home][match_idx[1][0]].T
            >= min_cosine
        )
        return matches

    accumulator = _EdgeAccumulator(home_points)
    if len(home_points) and shard["part"][0].as_py() == 0:
        local_links = np.vstack(
            [
                find_verified_links(queries)
                for queries in _iter_query_batches(home_points)
            ]
        )
        accumulator.add(home_points, np.triu(local_links | local_links.T, 1))
    for queries in _iter_query_batches(_shuffle_deterministically(cross_shard_queries)):
        accumulator.add(queries, find_verified_links(queries))
    return accumulator.result()


def _iter_query_batches(table: pa.Table) -> Iterator[pa.Table]:
    for start in range(0, len(table), _QUERY_BATCH_SIZE):
        yield table.slice(start, _QUERY_BATCH_SIZE)


class _EdgeAccumulator:
    """Accumulate weighted link counts for both endpoints, keeping only a spanning forest."""

    def __init__(self, home_points: pa.Table):
        self._ids = home_points["vec_id"].to_numpy()
        self._weights = home_points["weight"].to_numpy()
        self._received = np.zeros(len(home_points), np.int64)
        self._credits = []
        self._forest = self._ids[:0], self._ids[:0]

    def add(self, queries: pa.Table, is_linked: np.ndarray) -> None:
        ids = queries["vec_id"].to_numpy()
        weights = queries["weight"].to_numpy()
        query_idx, point_idx = np.nonzero(is_linked)
        query_counts = np.zeros(len(ids), np.int64)
        np.add.at(query_counts, query_idx, self._weights[point_idx])
        np.add.at(self._received, point_idx, weights[query_idx])
        self._credits.append(pa.table({"vec_id": ids, "links": query_counts}))
        sources, targets = self._forest
        self._forest = build_spanning_edges(
            np.r_[sources, ids[query_idx]], np.r_[targets, self._ids[point_idx]]
        )

    def result(self) -> pa.Table:
        home_counts = pa.table({"vec_id": self._ids, "links": self._received})
        link_counts = pa.concat_tables([*self._credits, home_counts])
        forest = pa.table(list(self._forest), names=["vec_id", "partner"])
        nonzero_counts = link_counts.filter(pc.greater(link_counts["links"], 0))
        return pa.concat_tables([nonzero_counts, forest], promote_options="default")


def _sample_ground_truth(
    points_df: DataFrame, min_cosine: float, sample_rows: int
) -> DataFrame:
    """Count ``true_links`` by brute force for a sample of points, omitting those with no links."""
    projected_df = points_df.select("vec_id", "group", "vector", "weight")
    sample = projected_df.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    broadcast_sample = points_df.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = broadcast_sample.value
        ids = sample["vec_id"].to_numpy()
        groups = sample["group"].combine_chunks()
        query_vectors = as_matrix(sample["vector"])
        link_counts = np.zeros(len(sample), np.int64)
        query_groups = pc.index_in(groups, groups).to_numpy()
        for batch in batches:
            for chunk in _iter_query_batches(
                batch.filter(pc.is_in(batch["group"], groups))
            ):
                candidates = as_matrix(chunk["vector"], query_vectors.shape[1])
                is_linked = (query_vectors @ candidates.T >= min_cosine) & (
                    ids[:, None] != chunk["vec_id"]
                )
                is_linked &= (
                    query_groups[:, None]
                    == pc.index_in(chunk["group"], groups).to_numpy()
                )
                link_counts += is_linked @ chunk["weight"].to_numpy()
        yield pa.record_batch(
            {"vec_id": ids[link_counts > 0], "true_links": link_counts[link_counts > 0]}
        )

    ship_package(points_df.sparkSession)
    partial_counts_df = projected_df.mapInArrow(
        count_links, "vec_id long, true_links long"
    )
    return materialize(
        partial_counts_df.groupBy("vec_id").agg(F.sum("true_links").alias("true_links"))
    )


def _estimate_recall(ground_truth_df: DataFrame, link_counts_df: DataFrame) -> float:
    """Return the lower of the overall link recall and the mean per-point recall."""
    found_links = coalesce_zero("links")
    recalls = (
        F.sum(found_links) / F.sum("true_links"),
        avg(found_links / col("true_links")),
        lit(1.0),
    )
    return (
        ground_truth_df.join(link_counts_df, "vec_id", "left")
        .agg(least(*recalls))
        .first()[0]
    )
