"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Each text is represented as a weighted set of lower-cased word shingles. Texts are linked if they
share a signature band and their exact weighted Jaccard similarity meets the threshold. The clusters
match those of an all-pairs comparison within each bucket, but those pairs are never materialized:

1. Deduplicate identical texts.
2. Compare each text with the pivot (the text with the smallest id) of each of its buckets. This
   resolves nearly every bucket, regardless of size.
3. If a bucket still contains multiple clusters, compare them in tiles of bounded size. Each text is
   shuffled as its symmetric difference from the pivot, which is small for near duplicates and
   sufficient to compute exact similarity. A tile returns only the edges that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from orgpulse.llm.arrays import (
    mix64,
    combine_hashes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    build_spanning_edges,
)
from orgpulse.llm.dedup.darts import WeightedSets, compute_signatures
from orgpulse.llm.tasks import (
    Columns,
    list_array,
    map_values,
    matrix_to_list_array,
    sanitize_text,
)
from orgpulse.llm.words import Words
from orgpulse.operators.components import connected_components_by_min_node
from orgpulse.operators.keys import first_per_key
from orgpulse.operators.skew import (
    join_salted,
    join_broadcast_or_salted,
    prefilter_by_keys,
)
from orgpulse.sinks.scratch import materialize, scratch_scope

_TEXTS_PER_SLICE = 256
_MIN_LOAD = 512
_COLUMNS_PER_PRODUCT = 2048
_EPSILON = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in
    five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def holds(self, total_weight, diff_size):
        """Check if two texts meet the threshold, given their total weight and symmetric difference."""
        return total_weight - diff_size >= (self.threshold - _EPSILON) * (
            total_weight + diff_size
        )

    def weighted_shingles(self, texts: pa.Array) -> WeightedSets:
        """Return each text's distinct shingles, weighted by ``1 + floor(log2(count))``.

        With raw counts, a long run of repeated filler would make unrelated texts look similar.
        """
        shingles, counts = Words.of(pc.utf8_lower(texts)).shingles(self.shingle_words)
        offsets = counts_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        weights = 1 + np.log2(np.diff(run_offsets)).astype(np.int64)
        return WeightedSets(
            counts_to_parent_indices(counts)[run_offsets[:-1]],
            shingles[run_offsets[:-1]],
            weights,
        )

    def buckets(self, texts: pa.Array) -> Columns:
        signatures = compute_signatures(
            self.weighted_shingles(texts), len(texts), self.bands * self.band_size
        )
        hashes = mix64(signatures.view(np.uint64)).view(np.int64)
        return [
            matrix_to_list_array(
                hashes.reshape(-1, self.bands, self.band_size).sum(axis=2)
            )
        ]

    def elements(self, texts: pa.Array) -> Columns:
        """Expand each text into an unweighted set with one element per unit of shingle weight."""
        doc_indices, keys, weights = self.weighted_shingles(texts)
        element_hashes = combine_hashes(
            np.repeat(keys, weights), concat_ranges(0, weights)
        )
        sizes = np.bincount(np.repeat(doc_indices, weights))
        return [list_array(element_hashes.view(np.int64), counts_to_offsets(sizes))]


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_load: int = 1 << 17,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (its cluster's smallest id) and ``kept``.

    Only ``doc_id`` and the full ``text`` are read. A text shorter than a shingle counts as a single
    shingle, so null, empty and blank texts form one cluster. Rows with the same id are treated as
    one document, represented by the text with the smallest digest. Rows with a null id are dropped.
    Empty input produces an empty result. ``tile_load`` is the approximate number of hashes on each
    side of a tile; it does not affect the result.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    with scratch_scope() as keep:
        signatures = materialize(_compute_text_signatures(texts, similarity))
        unique_docs = materialize(
            first_per_key(signatures, ["digest"], [col("doc_id")])
        )
        members = materialize(_find_bucket_members(unique_docs))
        pivot_diffs = materialize(
            _compare_with_pivots(members, unique_docs, texts, similarity)
        )

        is_similar = similarity.holds(col("size") + col("pivot_size"), col("differing"))
        clusters = materialize(
            connected_components_by_min_node(
                pivot_diffs.filter(is_similar).select("doc_id", "pivot")
            )
        )

        canonical_ids = unique_docs.select("digest", col("doc_id").alias("class_id"))
        exact_clusters = join_broadcast_or_salted(
            signatures.select("doc_id", "digest"), canonical_ids, ["digest"], ["doc_id"]
        )
        result = _relabel(exact_clusters, clusters)
        labelled_members = _relabel(
            members.withColumn("class_id", col("doc_id")), clusters
        )
        for merges in _iter_remaining_merges(
            labelled_members, pivot_diffs, similarity, tile_load
        ):
            result = _relabel(materialize(result), merges)
        is_canonical = col("doc_id") == col("class_id")
        return keep(result.select("doc_id", "class_id", is_canonical.alias("kept")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``find_duplicate_clusters``.

    If several rows share that id, keep the one whose text was used for clustering.
    """
    canonical_ids = (
        find_duplicate_clusters(docs, similarity).filter("kept").select("doc_id")
    )
    canonical_rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    return first_per_key(
        canonical_rows, ["doc_id"], [_digest(sanitize_text("row.text"))]
    ).select("row.*")


def _digest(text: Column | str = "text") -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _compute_text_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    signatures = map_values(
        texts.withColumn("digest", _digest()),
        col("text"),
        similarity.buckets,
        "buckets array<long>",
        ["doc_id", "digest"],
        _TEXTS_PER_SLICE,
    )
    return first_per_key(signatures, ["doc_id"], [col("digest")])


def _find_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot documents with its ``pivot``, the smallest id in the bucket."""
    doc_buckets = unique_docs.select("doc_id", explode("buckets").alias("bucket"))
    pivots = materialize(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("texts"))
        .filter(col("texts") > 1)
        .drop("texts")
    )
    candidates = prefilter_by_keys(doc_buckets, pivots, ["bucket"])
    members = join_salted(candidates, pivots, ["bucket"], ["doc_id"])
    return members.filter(col("doc_id") != col("pivot"))


def _compare_with_pivots(
    members: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the set sizes and symmetric ``difference`` of each distinct member-pivot pair."""
    pairs = members.select("doc_id", "pivot").distinct()
    doc_roles = (
        members.select(posexplode(array("doc_id", "pivot")).alias("side", "doc_id"))
        .groupBy("doc_id")
        .agg(
            (F.min("side") == 0).alias("is_member"),
            (F.max("side") == 1).alias("is_pivot"),
        )
    )
    candidates = materialize(
        unique_docs.select("doc_id", "digest").join(doc_roles, "doc_id")
    )
    candidate_texts = (
        prefilter_by_keys(texts, candidates, ["doc_id"])
        .withColumn("digest", _digest())
        .join(candidates, ["doc_id", "digest"])
    )
    element_sets = materialize(
        map_values(
            first_per_key(candidate_texts, ["doc_id", "digest"], [col("digest")]),
            col("text"),
            similarity.elements,
            "own array<long>",
            ["doc_id", "is_member", "is_pivot"],
        )
    )
    pivot_sets = (
        element_sets.filter("is_pivot").select("doc_id", "own").toDF("pivot", "pivots")
    )
    return (
        join_salted(pairs, pivot_sets, ["pivot"], ["doc_id"])
        .join(element_sets.filter("is_member"), "doc_id")
        .select(
            "doc_id",
            "pivot",
            size("own").alias("size"),
            size("pivots").alias("pivot_size"),
            concat(array_except("own", "pivots"), array_except("pivots", "own")).alias(
                "difference"
            ),
        )
        .withColumn("differing", size("difference"))
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with its connected component id, if it has one."""
    joined = join_broadcast_or_salted(
        df, components.toDF("class_id", "new"), ["class_id"], ["doc_id"], "left"
    )
    return joined.withColumn("class_id", coalesce("new", "class_id")).drop("new")


def _iter_remaining_merges(
    members: DataFrame,
    pivot_diffs: DataFrame,
    similarity: SimilarityConfig,
    tile_load: int,
) -> Iterator[DataFrame]:
    """Yield the within-bucket cluster merges that pivot comparison missed, to be applied in order.

    Buckets with many texts outside their largest cluster are probed first, comparing each block with
    one other. For a large group of near duplicates, this leaves few texts for the exhaustive pass.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(list(_find_tile_edges(tile, similarity)), names=["a", "b"])

    def find_merges(block_assignments: DataFrame, partner_blocks: Column) -> DataFrame:
        tile_keys = {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
        }
        edges = (
            block_assignments.filter(
                col("detour") <= 1 - similarity.threshold + 10 * _EPSILON
            )
            .join(
                pivot_diffs.select("doc_id", "pivot", "size", "difference"),
                ["doc_id", "pivot"],
            )
            .withColumn("partner", explode(partner_blocks))
            .withColumns(tile_keys)
            .select("bucket", *tile_keys, "block", "class_id", "size", "difference")
            .repartitionByRange("bucket", *tile_keys)
            .groupBy("bucket", *tile_keys)
            .applyInArrow(compare_tile, "a long, b long")
        )
        return materialize(connected_components_by_min_node(edges))

    block = col("block")
    num_minor = col("minor")
    num_major = col("major")
    block_assignments = _assign_blocks(members, pivot_diffs, tile_load)
    if not block_assignments.filter(num_minor > 1).isEmpty():
        probe_blocks = when(
            block < num_minor, array(block, num_minor + block % num_major)
        ).when(
            block < 2 * num_minor, sequence(block - num_minor, num_minor - 1, num_major)
        )
        yield (
            probe_merges := find_merges(
                block_assignments.filter(num_minor > 1), probe_blocks
            )
        )
        remaining_members = _relabel(
            block_assignments.select(members.columns), probe_merges
        )
        block_assignments = _assign_blocks(remaining_members, pivot_diffs, tile_load)
    if not block_assignments.isEmpty():
        num_partners = when(block < num_minor, num_minor + num_major).otherwise(
            num_minor
        )
        yield find_merges(block_assignments, sequence(lit(0), num_partners - 1))


def _assign_blocks(
    members: DataFrame, pivot_diffs: DataFrame, tile_load: int
) -> DataFrame:
    """Assign a ``block`` to each member of a bucket that contains multiple clusters.

    A bucket has ``minor`` blocks for its smaller clusters, followed by ``major`` blocks for its
    largest. Major blocks need not be compared with each other. ``detour`` is the smallest distance
    from the pivot to a minor text, minus this text's distance to the pivot. By the triangle
    inequality, it is a lower bound on the text's Jaccard distance to every minor text.
    """
    members = materialize(members)
    multi_cluster_buckets = materialize(
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(max_by("class_id", "count").alias("largest"), count("*").alias("classes"))
        .filter(col("classes") > 1)
        .drop("classes")
    )
    unresolved_members = materialize(
        join_salted(members, multi_cluster_buckets, ["bucket"], ["doc_id"]).join(
            pivot_diffs.drop("difference"), ["doc_id", "pivot"]
        )
    )
    is_minor = col("class_id") != col("largest")
    diff_size = col("differing")
    pivot_distance = 2 * diff_size / (col("size") + col("pivot_size") + diff_size)
    load = greatest(diff_size, lit(_MIN_LOAD))
    bucket_layouts = unresolved_members.groupBy("bucket").agg(
        ceil(F.sum(when(is_minor, load)) / tile_load).alias("minor"),
        ceil(F.sum(when(~is_minor, load)) / tile_load).alias("major"),
        F.min(when(is_minor, pivot_distance)).alias("nearest_minor"),
    )
    num_minor = col("minor")
    num_major = col("major")
    member_hash = xxhash64("doc_id", "bucket")
    block = when(is_minor, pmod(member_hash, num_minor)).otherwise(
        num_minor + pmod(member_hash, num_major)
    )
    distance_lower_bound = col("nearest_minor") - pivot_distance
    return materialize(
        join_salted(unresolved_members, bucket_layouts, ["bucket"], ["doc_id"]).select(
            *members.columns,
            num_minor,
            num_major,
            block.alias("block"),
            distance_lower_bound.alias("detour"),
        )
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all text pairs across the tile's two blocks and return edges that merge clusters."""
    blocks, cluster_ids, sizes = (
        tile[name].to_numpy() for name in ("block", "class_id", "size")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    lengths = pc.list_value_length(tile["difference"]).to_numpy()
    values = pc.list_flatten(tile["difference"]).to_numpy()
    _, value_indices, doc_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = doc_counts[value_indices] > 1
    rows = counts_to_parent_indices(lengths)[is_shared]
    columns = counts_to_offsets(doc_counts > 1)[value_indices[is_shared]]

    intersection_sizes = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(doc_counts > 1)
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(tile), min(_COLUMNS_PER_PRODUCT, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    diff_sizes = lengths[left, None] + lengths[right] - 2 * intersection_sizes
    a, b = np.nonzero(similarity.holds(sizes[left, None] + sizes[right], diff_sizes))
    return build_spanning_edges(cluster_ids[left[a]], cluster_ids[right[b]])
