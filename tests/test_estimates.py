"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, make_date, when

from orgpulse.plans.incremental import stg_events_incremental
from orgpulse.reports import estimates
from orgpulse.sinks.warehouse import Warehouse
from tests.support.compare import collect_by_key, collect_rows, fetch_sql_rows
from tests.support.rows import delivery, append_source_file, user, write_sources


@pytest.fixture(params=["empty_sources", "messy_sources", "large_sources"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_two_percent(spark, source_dir):
    query = """
        SELECT
            CAST(date_trunc('month', activity_date) AS DATE) AS month_start, org_id,
            count(*), count(DISTINCT distinct_id)
        FROM event_org_mapping WHERE activity_date IS NOT NULL GROUP BY month_start, ROLLUP (org_id)
    """
    exact = fetch_sql_rows(source_dir, "event_org_mapping", query)
    estimated = collect_rows(estimates.approx_active_users(spark, source_dir))
    assert len(estimated) == len(exact)
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: pytest.approx(row[3], rel=0.02) for row in exact
    }


def test_sketches_are_recomputed_only_for_changed_dates(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, product_users=[user("u", "a")])
    for sender, day in [("org-a", "2025-06-01"), ("u", "2025-06-02")]:
        append_source_file(
            source_dir, "product_events", [delivery(day, "x", sender, day, day)]
        )
        stg_events_incremental(spark, source_dir, target_dir=target)
        monthly_df = estimates.approx_active_users(spark, source_dir, target_dir=target)
    assert collect_by_key(monthly_df, "org_id", "active_users") == {"a": 2, None: 2}
    assert Warehouse(spark, target).user_sketches.dates_changed_since(1) == {
        "2025-06-02"
    }


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    mapped_df = spark.range(300_000).select(
        lit("a").alias("org_id"),
        make_date(lit(2025), lit(6), col("id") % 7 + 1).alias("activity_date"),
        (col("id") % 100_000).cast("string").alias("distinct_id"),
    )
    monthly_df = estimates.monthly_active_users(
        estimates.daily_user_sketches(mapped_df)
    )
    expected = pytest.approx(100_000, rel=0.02)
    assert collect_by_key(monthly_df, "org_id", "active_users") == {
        "a": expected,
        None: expected,
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    query = """
        SELECT
            CAST(date_trunc('month', activity_date) AS DATE), account_segment,
            list(avg_events_per_user ORDER BY avg_events_per_user)
        FROM fct_org_daily_activity WHERE activity_date IS NOT NULL GROUP BY ALL
    """
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(source_dir, "fct_org_daily_activity", query)
    }
    estimated = collect_rows(estimates.approx_engagement_quantiles(spark, source_dir))

    assert Counter(row[:3] for row in estimated) == {
        (*g, p): 1 for g in exact for p in (50, 90, 99)
    }
    for month, segment, percentile, org_days, value in estimated:
        values = exact[month, segment]
        rank = percentile / 100 * org_days
        tolerance = 0.002 * org_days + 1
        assert org_days == len(values) and value in values
        assert (
            bisect_left(values, value) - tolerance
            <= rank
            <= bisect_right(values, value) + tolerance
        )


def test_heavy_senders_are_detected_and_light_senders_excluded(spark, source_dir):
    query = """
        SELECT
            CAST(date_trunc('week', _airbyte_extracted_at) AS DATE) AS week_start, distinct_id,
            sum(count(*)) OVER (PARTITION BY week_start), count(*)
        FROM product_events WHERE distinct_id IS NOT NULL GROUP BY week_start, distinct_id
    """
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows(source_dir, "sender_orgs", query)
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_heavy_senders(spark, source_dir))
    }

    assert {
        key for key, row_count in exact.items() if row_count > 0.01 * key[2]
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert exact[key] >= 0.005 * key[2]
        assert abs(estimate - exact[key]) <= 0.001 * key[2]


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    sender = when(row_id % 99 == 0, "heavy").when(row_id % 201 == 1, "light")
    deliveries_df = spark.range(198_000).select(
        sender.otherwise(row_id.cast("string")).alias("distinct_id"),
        lit("2025-06-20").cast("timestamp_ntz").alias("_airbyte_extracted_at"),
    )
    estimated = collect_by_key(
        estimates.find_heavy_hitters(deliveries_df), "distinct_id", "estimated_rows"
    )
    assert estimated == {"heavy": pytest.approx(2000, abs=198)}
