"""Tests for range-partitioned ranks and quantiles, compared with an in-memory sort."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import desc, desc_nulls_last

from orgpulse.operators import ranking
from orgpulse.operators.keys import join_null_safe, top_n_per_key
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import create_df

RNG = random.Random(11)
GROUPS = {
    "large": [RNG.randrange(400) for _ in range(900)],
    None: [5, 5, 5, 9, None],
    "even": [1, 2, 30, 40],
    "single": [7],
    "no values": [None, None],
}


@pytest.fixture(scope="module")
def values(spark):
    """Return test data in a session with AQE coalescing disabled to preserve small partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    pairs = [(group, value) for group, members in GROUPS.items() for value in members]
    return create_df(
        session, "id int, g string, value int", [(n, *p) for n, p in enumerate(pairs)]
    )


def test_range_ids_follow_sort_order(values):
    range_ids = collect_by_key(ranking.with_range_id(values, ["id"]), "id", "_range")
    ordered_range_ids = [range_ids[row_id] for row_id in sorted(range_ids)]
    assert (
        ordered_range_ids == sorted(ordered_range_ids)
        and len(set(ordered_range_ids)) == 8
    )


def test_row_numbers_are_consecutive_across_partitions(values):
    numbered_df = ranking.with_row_number(
        values, "position", [desc_nulls_last("value"), "id"]
    )
    rows = sorted(
        collect_rows(values, "value", "id"),
        key=lambda r: (r[0] is None, -(r[0] or 0), r[1]),
    )
    assert collect_by_key(numbered_df, "id", "position") == {
        row[1]: n for n, row in enumerate(rows, start=1)
    }


def test_quantiles_ignore_null_values_and_keep_null_group(values):
    quantiles_df = (
        ranking.cumulative_distribution(values, ["g"], "value")
        .groupBy("g")
        .agg(
            ranking.median_of("value").alias("m"),
            ranking.percentile_of("value", 95).alias("p"),
        )
    )
    actual = collect_by_key(quantiles_df, "g", "m", "p")
    assert actual.pop("no values") == (None, None)
    assert len(actual) == len(GROUPS) - 1
    for group, quantiles in actual.items():
        non_null = sorted(value for value in GROUPS[group] if value is not None)
        assert quantiles == (
            statistics.median(non_null),
            non_null[math.ceil(len(non_null) * 95 / 100) - 1],
        )


def test_tied_values_have_same_percent_rank(values):
    distribution_df = ranking.cumulative_distribution(
        values.dropna(subset="value"), ["g"], "value"
    )
    for group, value, percent_rank in collect_rows(
        distribution_df.select("g", "value", ranking.percent_rank_from_distribution())
    ):
        peers = [peer for peer in GROUPS[group] if peer is not None]
        assert percent_rank == sum(peer < value for peer in peers) / max(
            len(peers) - 1, 1
        )


def test_top_n_per_key(values):
    top_df = top_n_per_key(
        values.filter("g in ('even', 'single')"), ["g"], [desc("value")], 2, "rank"
    )
    assert sorted(collect_rows(top_df, "g", "rank", "value")) == [
        ("even", 1, 40),
        ("even", 2, 30),
        ("single", 1, 7),
    ]


def test_null_safe_join_matches_null_keys(values):
    labels_df = create_df(values.sparkSession, "g string, label int", [(None, 1)])
    joined_df = join_null_safe(values, labels_df, ["g"])
    assert collect_rows(joined_df, "g", "label") == [(None, 1)] * len(GROUPS[None])
