"""Tests for salted joins and the bitmap prefilter, compared with standard joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from orgpulse.operators.skew import join_broadcast_or_salted, prefilter_by_keys
from tests.support.compare import collect_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: one third share a hot key and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 6).when(row_id % 3 == 1, row_id)
    return spark.range(9000).select("id", key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(0, 9000, 2).select(
        col("id").alias("key"), explode(lit(["x", "y"]))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(rows, table, how, no_broadcasts):
    joined_df = join_broadcast_or_salted(rows, table, ["key"], by=["id"], how=how)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(rows.join(table, "key", how))
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, rows, table, no_broadcasts
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_broadcast_or_salted(
            rows, table, ["key"], by=["id"], how="left"
        )
        partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(rows, table):
    candidate_ids = set(collect_rows(prefilter_by_keys(rows, table, ["key"]), "id"))
    matching_ids = set(collect_rows(rows.join(table, "key", "semi"), "id"))
    assert matching_ids <= candidate_ids and len(candidate_ids - matching_ids) < 5
