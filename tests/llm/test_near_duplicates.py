"""Tests for DartMinHash, and for near-duplicate clustering against an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orgpulse.llm import queries
from orgpulse.llm.dedup.darts import WeightedSets, compute_signatures
from orgpulse.llm.dedup.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.support import documents, generate_text, reference_components, stored


def brute_force_classes(texts):
    bags = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        counts = Counter(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        bags[doc_id] = Counter(
            {shingle: count.bit_length() for shingle, count in counts.items()}
        )
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}

    def is_similar(a, b):
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        return 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)

    pairs = itertools.combinations(sorted(bags, key=sizes.get), 2)
    edges = [(a, b) for a, b in pairs if sizes[b] < 2 * sizes[a] and is_similar(a, b)]
    return reference_components(bags, edges)


def collect_class_ids(clusters):
    rows = clusters.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("elements", "scale"), [(3, 1), (400, 1), (50, 0.001), (50, 5000)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = rng.random((2, elements)) * 4 * scale
    keys = rng.integers(0, 2**63, elements, np.uint64)
    sets = WeightedSets(np.repeat([0, 1], elements), np.tile(keys, 2), weights.ravel())
    first, second, empty = compute_signatures(sets, 3, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)
    assert np.isfinite([first, second]).all() and np.isinf(empty).all()
    assert (
        compute_signatures(sets.select(sets.owners == 0), 1, 4000)[0] == first
    ).all()


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    words = [f"w{i}" for i in range(54)]
    texts = [
        " ".join(words),
        " ".join(words[:44]),
        " ".join(words[11:]),
        "ha " * 20,
        "ha " * 90,
    ]
    assert collect_class_ids(find_duplicate_clusters(documents(spark, texts))) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
    }


def test_shared_boilerplate_does_not_cluster_unrelated_texts(spark):
    texts = [generate_text(seed, 30) + " and so on" * 400 for seed in (1, 2)]
    assert collect_class_ids(find_duplicate_clusters(documents(spark, texts))) == {
        0: 0,
        1: 1,
    }


def test_finds_duplicates_that_do_not_match_the_bucket_pivot(spark, no_broadcasts):
    rng = random.Random(0)
    template = generate_text(0, 150)
    texts = [apply_random_edits(template, 4, rng) for _ in range(60)]
    for _ in range(240):
        texts.append(
            apply_random_edits(
                rng.choice(texts[-100:] + texts[30:31] * 40), rng.randint(1, 4), rng
            )
        )
    # An LSH band size of 1 puts most of these texts into the same few buckets.
    clusters = find_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(bands=12, band_size=1), 30_000
    )
    expected = brute_force_classes(dict(enumerate(texts)))
    assert (
        collect_class_ids(clusters) == expected
        and 40 < len(set(expected.values())) < 150
    )


def test_large_clusters_of_exact_and_near_duplicates(spark, no_broadcasts):
    rng = random.Random(1)
    base = generate_text(1, 200)
    texts = (
        [generate_text(2, 50)] * 700
        + [apply_random_edits(base, 1, rng) for _ in range(700)]
        + [generate_text(3, 200)]
    )
    sizes = Counter(
        collect_class_ids(find_duplicate_clusters(documents(spark, texts))).values()
    )
    assert sizes == {0: 700, 700: 700, 1400: 1}


def test_clustering_handles_edge_case_rows(spark):
    long_text = generate_text(4, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + " and more"),
        (9, long_text[:300_000] + generate_text(5, 80_000)),
    ]
    docs = documents(spark, [*rows, (None, "two"), (6, "two"), (4, "two words")])
    clusters = find_duplicate_clusters(
        docs.withColumns({n: lit(0) for n in ("class_id", "digest")})
    )
    assert collect_class_ids(clusters) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 7,
        9: 9,
    }


def test_removes_duplicates_when_distinct_texts_share_an_id(spark):
    texts = [generate_text(seed, 20) for seed in range(20)]
    rows = [*enumerate(texts, 100), *((i // 2, text) for i, text in enumerate(texts))]
    docs = documents(spark, rows).withColumns(
        {n: lit(n) for n in ("row", "_rank", "kept")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.text for row in deduplicated.collect()) == sorted(texts)


def test_empty_table(spark):
    assert find_duplicate_clusters(documents(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, sample_sources):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_sources, "documents")}
    expected = brute_force_classes(texts)
    assert (
        collect_class_ids(queries.near_duplicate_documents(spark, sample_sources))
        == expected
    )
    assert len(set(expected.values())) < len(set(texts.values()))
