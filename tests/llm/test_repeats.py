"""Tests of exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from orgpulse.llm import queries
from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.dedup.exchange import Grid
from orgpulse.llm.dedup.repeats import remove_duplicate_substrings
from orgpulse.llm.dedup.suffix_runs import front_code, loser_tree_merge, merge_runs
from tests.llm.support import documents, generate_text, stored


def brute_force_remove_repeats(rows, length):
    """Return the ID, size in bytes, removed spans and retained bytes of each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen_windows, results = set(), []
    for _, group in itertools.groupby(
        sorted(texts, key=id_order), key=lambda row: row[0]
    ):
        group = list(group)
        for doc_id, text in group:
            removal_mask = bytearray(len(text))
            for offset in range(len(text) - length + 1):
                if text[offset : offset + length] in seen_windows:
                    removal_mask[offset : offset + length] = b"x" * length
            retained = bytes(
                byte
                for byte, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            )
            results.append(
                (
                    doc_id,
                    len(text),
                    [m.span() for m in re.finditer(b"x+", removal_mask)],
                    retained,
                )
            )
        seen_windows.update(
            text[offset : offset + length]
            for _, text in group
            for offset in range(len(text))
        )
    return sorted(results, key=id_order)


def id_order(row):
    return row[0] is None, row[0] or 0, *row[1:]


def compute_lcp_array(strings):
    return [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(strings)),
    ]


def generate_overlapping_texts(seed):
    """Concatenate random slices of a few source texts, so duplicates start and end at arbitrary offsets."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 60, "fr"),
        "ab" * 90,
        "a" * 130,
        "".join(rng.choices("xy\0", k=400)),
    ]

    def random_fragment():
        source = rng.choice(sources)
        start = rng.randrange(120)
        return source[start : start + rng.randrange(130)] + rng.choice(["", "#", "é"])

    return [
        "".join(random_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]


six_byte_strings = st.lists(st.sampled_from(b"\0a\xff"), min_size=6, max_size=6).map(
    bytes
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(six_byte_strings, min_size=1).map(sorted), min_size=1, max_size=11
    )
)
def test_merging_front_coded_runs_returns_sorted_rows_and_lcps(runs):
    strings = sum(runs, [])
    sizes = np.array([len(run) for run in runs])
    rows = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 6)
    encoded = front_code(rows, np.arange(len(rows)), counts_to_offsets(sizes), depth=5)
    merged, order = merge_runs(encoded, sizes, width=6, depth=5)
    expected = sorted(string[:5] for string in strings)
    assert [bytes(row[:5]) for row in merged.rows] == expected
    assert merged.lcps.tolist() == compute_lcp_array(expected)
    assert (
        sorted(order) == list(range(len(rows)))
        and (rows[merged.doc_ids] == merged.rows).all()
    )


def test_merge_reads_a_shared_prefix_once_per_run():
    read_offsets = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, offset):
            read_offsets.append(offset)
            return super().__getitem__(offset)

    runs = [
        [b"p" * 40 + bytes([n]) for n in range(start, 200, 4)] for start in range(4)
    ]
    lcps = np.concatenate([compute_lcp_array(run) for run in runs])
    loser_tree_merge(
        list(map(ReadTrackingBytes, sum(runs, []))), lcps, np.full(4, 50), depth=41
    )
    assert sum(offset < 40 for offset in read_offsets) == 2 * 40 * (len(runs) - 1)


@pytest.mark.parametrize(
    ("blocks", "max_fan", "levels"), [(1, 2, 1), (7, 7, 1), (8, 7, 2), (50, 4, 3)]
)
def test_grid_routes_entries_to_their_groups_with_bounded_fan_in(
    blocks, max_fan, levels
):
    grid = Grid.covering(blocks, max_fan)
    assert grid.levels == levels and grid.size >= blocks
    groups_by_node = {block: set(range(grid.size)) for block in range(grid.size)}
    for level in range(levels):
        received, fan_in = defaultdict(set), Counter()
        for sender, sender_groups in groups_by_node.items():
            groups = np.array(sorted(sender_groups))
            receivers, bounds = grid.route(sender, level, groups)
            fan_in.update(receivers)
            for receiver, partition in zip(
                receivers, np.split(groups, bounds[1:-1]), strict=True
            ):
                received[receiver].update(partition)
        assert max(fan_in.values()) <= max_fan
        groups_by_node = received
    assert groups_by_node == {group: {group} for group in range(grid.size)}


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"block_bytes": 1500}),
        (50, {"block_bytes": 3000, "hot_occurrences": 6}),
        (17, {"block_bytes": 3000, "hot_occurrences": 40}),
        (101, {"block_bytes": 3000, "hot_occurrences": 3}),
        (50, {"block_bytes": 1500, "max_fan": 3}),
        (50, {"block_bytes": 3000, "hot_occurrences": 6, "max_fan": 4}),
        (17, {"block_bytes": 3000, "hot_occurrences": 40, "max_fan": 4}),
    ],
)
def test_matches_brute_force(spark, length, options):
    rows = list(enumerate(generate_overlapping_texts(length + len(options)), -20))
    result_df = remove_duplicate_substrings(documents(spark, rows), length, **options)
    assert sorted(result_df.collect()) == brute_force_remove_repeats(rows, length)


def test_handles_boundary_conditions_and_edge_case_rows(spark):
    passage = generate_text(1, 30)[:50]
    other = generate_text(2, 30)[:60]
    rows = [
        *[(1, passage + "." + passage), (2, f"<{passage}>"), (3, f"[{passage[:49]}]")],
        *[(4, other[:30]), (5, other[30:]), (6, other), (6, other), (6, "a" * 80)],
        *[(None, other), (None, "z" * 70), (None, "z" * 70), (7, None), (8, "")],
        *[
            (10, "a" * 400_000),
            (11, generate_text(3, 40_000)),
            (12, generate_text(3, 50_000)),
        ],
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("block", "order", "kept")}
    )
    result_rows = remove_duplicate_substrings(
        docs_df, keep=["doc_id", "block", "order", "kept"]
    ).collect()
    assert {(row.block, row.order) for row in result_rows} == {("block", "order")}
    actual = sorted(((row.doc_id, *row[3:]) for row in result_rows), key=id_order)
    assert actual == brute_force_remove_repeats(rows, 50)
    assert [spans for _, _, spans, _ in actual[:8]] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("hot_id", [75, None])
def test_hot_key_rows_are_distributed_across_partitions(spark, hot_id, no_broadcasts):
    texts = generate_overlapping_texts(5)
    rows = [
        *enumerate(texts),
        *[(hot_id, texts[3] + generate_text(9, 40) + texts[140])] * 301,
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("copies", "lot", "a.b")}
    )
    result_df = remove_duplicate_substrings(
        docs_df, keep=["doc_id", "copies", "lot", "a.b"], block_bytes=6000
    )
    actual = result_df.withColumn("task", spark_partition_id()).collect()
    assert {row[1:4] for row in actual} == {("copies", "lot", "a.b")}
    assert sorted(
        ((row.doc_id, *row[4:7]) for row in actual), key=id_order
    ) == brute_force_remove_repeats(rows, 50)
    assert (
        max(Counter(row.task for row in actual if row.doc_id == hot_id).values()) < 120
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    passage = generate_text(1, 30)
    docs_df = documents(spark, [f"©{passage}è", f"1é{passage}é2"])
    assert (
        sorted(remove_duplicate_substrings(docs_df).collect())[1].kept == b"1\xc3\xa92"
    )
    assert (
        sorted(remove_duplicate_substrings(docs_df, whole_characters=True).collect())[
            1
        ].kept
        == b"12"
    )


def test_handles_empty_input_and_texts_shorter_than_the_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
    assert remove_duplicate_substrings(documents(spark, ["short"])).collect() == [
        (0, 5, [], b"short")
    ]
    multilevel_df = remove_duplicate_substrings(
        documents(spark, ["short", None]), block_bytes=30, max_fan=2
    )
    assert sorted(multilevel_df.collect()) == [(0, 5, [], b"short"), (1, 0, [], b"")]


def test_repeated_passages_query_matches_brute_force_in_one_scan(spark, sample_sources):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(sample_sources, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(rows, 50)
    ]
    result_df = queries.repeated_passages(spark, sample_sources)
    assert sorted(result_df.collect()) == expected
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial")[0]
    )
    assert plan.count("FileScan") == 1
