"""Collapse very large groups of near-duplicates before the search, without changing any link.

Core vectors, those within half the threshold angle of a centre, are all linked to each other.
Outside the core they can only link to boundary vectors, which lie up to one threshold angle further
out. Core vectors with the same boundary links therefore have the same links overall, and can be
searched as one weighted point, like exact duplicates.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orgpulse.llm.vectors.arrow import as_matrix
from orgpulse.sinks.scratch import materialize

_SAMPLE_ROWS = 1024
_MIN_HITS = 8
_MAX_GROUPS = 16
_MAX_BOUNDARY_ROWS = 256
_EPSILON = 1e-9


def identity(*cols: Column | str) -> Column:
    """Return a 128-bit hash key shared by the rows that are searched as one point."""
    return struct(
        *(xxhash64(lit(seed), *cols).alias(f"half_{seed}") for seed in (1, 2))
    )


def collapse_hot_groups(df: DataFrame, min_cosine: float, min_rows: int) -> DataFrame:
    """Assign one ``point`` key to rows with the same links in dense groups of ``min_rows`` or more.

    A bounded sample is used only to locate the groups. A group that the sample misses, or whose
    boundary is too large to send to every task, is left to the regular search.
    """
    angle = math.acos(min_cosine)
    linkable_df = df.filter(col("vector").isNotNull())
    sample = linkable_df.orderBy(xxhash64("vec_id")).limit(_SAMPLE_ROWS).toArrow()
    min_hits = max(min_rows * len(sample) / max(linkable_df.count(), 1), _MIN_HITS)
    for group, centre in _find_dense_centres(sample, min_cosine, min_hits):
        centre_similarity = when(col("group") == group, _cosine_similarity(lit(centre)))
        is_core = centre_similarity >= math.cos(angle / 2) + _EPSILON
        is_near = centre_similarity >= math.cos(min(1.5 * angle, math.pi)) - _EPSILON
        boundary_rows = (
            df.filter(is_near & ~is_core).select("vector").take(_MAX_BOUNDARY_ROWS + 1)
        )
        if len(boundary_rows) <= _MAX_BOUNDARY_ROWS:
            boundary_json = lit(json.dumps([row.vector for row in boundary_rows]))
            boundary_vectors = from_json(boundary_json, "array<array<double>>")
            links = transform(
                boundary_vectors, lambda other: _cosine_similarity(other) >= min_cosine
            )
            collapsed_key = when(is_core, identity(lit(centre), "group", links))
            df = materialize(df.withColumn("point", coalesce(collapsed_key, "point")))
    return df


def _find_dense_centres(
    sample: pa.Table, min_cosine: float, min_hits: float
) -> Iterator[tuple[str, np.ndarray]]:
    vectors = as_matrix(sample["vector"])
    groups = sample["group"].to_numpy()
    is_linked = (vectors @ vectors.T >= min_cosine) & (groups[:, None] == groups)
    for _ in range(_MAX_GROUPS):
        hits = is_linked.sum(axis=1)
        if hits.max(initial=0) < min_hits:
            return
        densest_idx = int(hits.argmax())
        is_member = is_linked[densest_idx].copy()
        centre = vectors[is_member].sum(axis=0)[: len(sample["vector"][densest_idx])]
        yield groups[densest_idx], centre / np.linalg.norm(centre)
        is_linked[:, is_member] = False


def _cosine_similarity(other: Column) -> Column:
    products = zip_with("vector", other, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
