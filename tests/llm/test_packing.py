"""Tests for minimum bin slack packing, using brute force and document reconstruction."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from orgpulse.llm import queries
from orgpulse.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    iter_minimum_slack_patterns,
    pack_pieces,
)
from tests.llm.support import stored


def total(length_counts):
    return sum(length * count for length, count in length_counts.items())


def make_encoded_df(spark, rows):
    encoded_rows = [
        (doc_id, ids and np.array(ids, "<u4").tobytes()) for doc_id, ids in rows
    ]
    return spark.createDataFrame(encoded_rows, "doc_id long, ids binary")


def sequence_lengths(packed, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit capacity."""
    lengths = Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal(available, capacity):
    choices = itertools.product(*(range(count + 1) for count in available.values()))
    sums = [total(dict(zip(available, choice, strict=True))) for choice in choices]
    subset = solve_subset_sum(available, capacity)
    assert subset <= Counter(available)
    assert total(subset) == max(value for value in sums if value <= capacity)


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    assert list(iter_minimum_slack_patterns({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


def test_plan_for_huge_histogram_is_compact_and_uses_each_piece_once():
    counts = np.random.default_rng(0).integers(1, 10**9, 512).tolist()
    histogram = dict(enumerate(counts, 1))
    patterns = list(iter_minimum_slack_patterns(histogram, 512))
    used_counts = Counter()
    for pattern, repeats in patterns:
        assert total(pattern) <= 512
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(patterns) < 2 * 512


def test_sequences_contain_every_token_once_and_are_padded(spark):
    rows = [
        (n, list(range(100 * n + 2, 100 * n + 2 + n * 7 % 45)) or None)
        for n in range(60)
    ]
    packed = pack_pieces(
        split_into_pieces(make_encoded_df(spark, rows), 20, end_id=1), 20
    )
    doc_pieces = defaultdict(dict)
    for sequence in assemble_sequences(packed, 20, pad_id=0).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [0] * (20 - num_tokens)
        )
        for offset, doc_id, start, length in sequence.pieces:
            doc_pieces[doc_id][start] = ids[offset : offset + length]
    rebuilt = {
        n: sum((parts[pos] for pos in sorted(parts)), [])
        for n, parts in doc_pieces.items()
    }
    assert rebuilt == {doc_id: [*(ids or []), 1] for doc_id, ids in rows}


@pytest.mark.parametrize(("tokens", "padded"), [(4, 4), (5, 16)])
def test_only_power_of_two_lengths_skip_padding(spark, tokens, padded):
    packed = pack_pieces(
        split_into_pieces(make_encoded_df(spark, [(0, [7] * (tokens - 1))]), 16, 1), 16
    )
    assert len(assemble_sequences(packed, 16, pad_id=0).first().ids) == 4 * padded


def test_handles_length_skew_duplicates_null_ids_and_column_collisions(
    spark, no_broadcasts
):
    rows = (
        [(n, [5, 5]) for n in range(3000)]
        + [(7, [5] * 4)] * 3
        + [(None, None), (9, [5] * 9000)]
    )
    pieces = split_into_pieces(make_encoded_df(spark, rows), 8, end_id=1)
    extra_columns = {name: lit("mine") for name in ("offset", "number", "piece")}
    packed = pack_pieces(pieces.withColumns(extra_columns), 8).collect()
    assert sum(sequence_lengths(packed, 8).values()) == 3000 * 3 + 3 * 5 + 1 + 9001
    assert {(piece.number, piece.piece) for piece in packed} == {("mine", "mine")}


def test_packing_with_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(doc_id, [token, 5]) for doc_id in (None, 3) for token in range(20)]

    def collect_placements(ordered_rows):
        pieces = split_into_pieces(
            make_encoded_df(spark, ordered_rows).coalesce(1), 8, end_id=1
        )
        packed = pack_pieces(
            pieces.withColumn("tags", create_map("start", "length")), 8
        )
        return {
            (p.doc_id, bytes(p.ids)): (p.sequence_id, p.offset)
            for p in packed.collect()
        }

    assert collect_placements(rows) == collect_placements(rows[::-1])


def test_empty_table_and_oversized_pieces(spark):
    assert pack_pieces(split_into_pieces(make_encoded_df(spark, []), 8, 1), 8).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            split_into_pieces(make_encoded_df(spark, [(0, [5] * 20)]), 16, 1), 8
        )


def test_packed_pieces_query_matches_reference(spark, sample_sources, tokenizers):
    reference = tokenizers(queries.BYTE_LEVEL)[1]
    packed = queries.packed_pieces(spark, sample_sources).collect()
    expected = []
    for doc in stored(sample_sources, "documents"):
        ids = np.array(
            [*reference.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            )
    assert sorted(piece[:5] for piece in packed) == sorted(expected)
    lengths = sequence_lengths(packed, 2048)
    assert sum(lengths.values()) > 0.995 * 2048 * len(lengths)
