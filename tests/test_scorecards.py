"""Tests for the scoring rules at every band boundary."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from orgpulse.functions import scores
from orgpulse.models.adoption import score_adoption
from orgpulse.plans.single_models import (
    fct_customer_ai_adoption_30d,
    fct_org_daily_activity,
    fct_reference_readiness_30d,
)
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import delivery, create_df, write_sources

# Every reachable score. Columns: active days, seat utilization (%), health score, retention risk,
# and readiness scores for ARR up to 150,000, up to 250,000 and above 250,000.
SCORE_TABLE = [
    (28, 76, "93.6", "Low", "85.8", "95.0", "97.0"),
    (28, 75, "88.3", "Medium", "83.9", "93.2", "95.2"),
    (28, 50, "83.1", "Medium", "82.1", "91.3", "93.3"),
    (27, 76, "90.1", "Low", "84.5", "93.8", "95.8"),
    (22, 51, "84.8", "Medium", "82.7", "91.9", "93.9"),
    (22, 50, "79.6", "Medium", "80.9", "90.1", "92.1"),
    (21, 200, "84.8", "Medium", "82.7", "91.9", "93.9"),
    (16, 75, "79.5", "Medium", "80.8", "90.1", "92.1"),
    (16, 1, "74.3", "Medium", "79.0", "88.3", "90.3"),
    (15, 76, "77.8", "Medium", "80.2", "89.5", "91.5"),
    (15, 51, "72.5", "Medium", "78.4", "87.6", "89.6"),
    (1, 50, "67.3", "High", "76.6", "85.8", "87.8"),
]
ARR_BANDS = {None: 0, -1.0: 0, 150_000.0: 0, 150_000.01: 1, 250_000.0: 1, 250_000.01: 2}


def test_health_and_readiness_in_every_band(spark):
    expected = {
        (days, utilization, arr): (
            Decimal(health),
            risk,
            Decimal(readiness[band]),
            risk == "Low" and band > 0,
        )
        for (days, utilization, health, risk, *readiness), (arr, band) in product(
            SCORE_TABLE, ARR_BANDS.items()
        )
    }
    arr = col("arr")
    health = scores.health_score(
        scores.usage_points(col("days")),
        scores.engagement_points(col("used"), lit(100)),
    )
    scored_df = create_df(
        spark, "days long, used long, arr double", expected
    ).withColumns(
        {
            "health": health,
            "risk": scores.retention_risk(health),
            "readiness": scores.readiness_score(health, arr, lit(13)),
            "case_study": scores.is_case_study_ready(health, arr),
        }
    )
    assert {row[:3]: row[3:] for row in collect_rows(scored_df)} == expected


def test_adoption_tier_uses_unrounded_uncapped_score(spark):
    expected = {
        (9365, 9): ("90.0", "Adopter"),
        (9375, 9): ("90.0", "Champion"),
        (9625, 2): ("70.0", "Adopter"),
        (9624, 2): ("70.0", "Growing"),
        (5375, 1): ("50.0", "Growing"),
        (5374, 1): ("50.0", "At-Risk"),
        (10_000, 12): ("101.5", "Champion"),
    }
    usage_df = create_df(
        spark, "ai_event_count long, distinct_ai_features long", expected
    )
    scored_df = score_adoption(usage_df.withColumn("all_events", lit(10_000)))
    rows = collect_rows(
        scored_df, *usage_df.columns, "effective_adoption_score", "adoption_tier"
    )
    assert {row[:2]: (str(row[2]), row[3]) for row in rows} == expected


def write_ai_events_by_age(source_dir, today, ages_in_days):
    events = [
        delivery(age, "ai_x:used", f"org-{age}", str(today - timedelta(days=age)))
        for age in ages_in_days
    ]
    return write_sources(
        source_dir, product_events=[*events, delivery("x", "ai_x", "org-x", None)]
    )


@pytest.mark.parametrize("with_stored_mart", [False, True])
def test_adoption_window_includes_31_days_and_future_dates(
    spark, tmp_path, target, with_stored_mart
):
    options = {"today": date(2025, 3, 15), "target_dir": target}
    source_dir = write_ai_events_by_age(tmp_path, options["today"], [31, 30, -1])
    if with_stored_mart:
        fct_org_daily_activity(spark, source_dir, **options)
    scorecard_df = fct_customer_ai_adoption_30d(spark, source_dir, **options)
    assert collect_by_key(scorecard_df, "org_id", "ai_tickets_pct") == {
        "30": 100,
        "-1": 100,
    }


@pytest.mark.parametrize(
    ("today", "readiness"), [(date(2024, 1, 31), "72.8"), (date(2024, 2, 1), "76.6")]
)
def test_readiness_window_includes_91_days_and_tenure_counts_month_boundaries(
    spark, tmp_path, today, readiness
):
    source_dir = write_ai_events_by_age(tmp_path, today, [91, 90, -1])
    scorecard_df = fct_reference_readiness_30d(spark, source_dir, today=today)
    scores_without_seats = (Decimal("67.3"), Decimal(readiness))
    assert collect_by_key(
        scorecard_df, "org_id", "health_score", "reference_readiness_score"
    ) == {
        "90": scores_without_seats,
        "-1": scores_without_seats,
    }


def test_readiness_is_sorted_by_score_descending(spark, messy_sources):
    actual = collect_rows(
        fct_reference_readiness_30d(spark, messy_sources), "reference_readiness_score"
    )
    assert actual == sorted(actual, reverse=True) and len(set(actual)) > 3
