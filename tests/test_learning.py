"""Tests for the ML jobs: holdout accuracy, data leakage and degenerate inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from orgpulse.learning import churn, forecast, recommendations, revenue_loss, segments
from orgpulse.workspace import Workspace
from tests.support.compare import (
    assert_results_equal,
    collect_by_key,
    collect_result,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.rows import create_df

ORG_DAYS_SCHEMA = "org_id string, activity_date date, total_event_count long"
PROFILES_SCHEMA = "org_id string, " + ", ".join(
    f"{name} double" for name in segments.SHARE_COLUMNS.values()
)
USAGE_SCHEMA = "org_id string, ai_feature string, events long"


def area_under_roc(scores, labels):
    positive = scores[labels][:, None]
    negative = scores[~labels]
    return ((positive > negative) + 0.5 * (positive == negative)).mean()


def fetch_churn_outcomes(source_dir, cutoff_date):
    query = f"""
        SELECT
            org_id,
            count(*) FILTER (DATE '{cutoff_date}' - activity_date BETWEEN 0 AND 29) AS active_days,
            count(*) FILTER (activity_date - DATE '{cutoff_date}' BETWEEN 1 AND 30) = 0
        FROM daily_measures GROUP BY org_id HAVING active_days > 0
    """
    return fetch_sql_rows(source_dir, "daily_measures", query)


def test_churn_model_beats_baselines_on_holdout_month(spark, large_sources):
    rows = collect_rows(churn.churn_risk_model(spark, large_sources))
    assert sorted(row[:3] for row in rows) == sorted(
        fetch_churn_outcomes(large_sources, "2025-05-31")
    )

    _, active_days, churned, probabilities = map(np.array, zip(*rows))
    training_rate = np.mean(
        [row[2] for row in fetch_churn_outcomes(large_sources, "2025-04-30")]
    )
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert area_under_roc(probabilities, churned) > area_under_roc(
        -active_days, churned
    )
    assert np.mean((probabilities - churned) ** 2) < np.mean(
        (training_rate - churned) ** 2
    )


def test_churn_scores_ignore_data_after_cutoff(spark, sample_sources):
    workspace = Workspace(spark, sample_sources)
    cutoff_date = date(2025, 5, 31)

    def train_and_score(org_days_df):
        churn.train_churn_model(workspace.tables.churn_model, org_days_df, cutoff_date)
        scored_df = churn.score_churn(
            workspace.tables.churn_model, org_days_df, cutoff_date
        )
        return collect_result(scored_df.select("org_id", "churn_probability"))

    history_df = workspace.org_days().filter(col("activity_date") <= cutoff_date)
    assert_results_equal(
        train_and_score(workspace.org_days()), train_and_score(history_df)
    )


def test_churn_model_without_positive_labels_uses_smoothed_base_rate(spark):
    org_days = [(org, date(2025, month, 20), 1) for org in "abc" for month in (4, 5)]
    examples_df = churn.build_churn_examples(
        create_df(spark, ORG_DAYS_SCHEMA, [*org_days, ("a", None, 1)]),
        date(2025, 4, 30),
    )
    assert churn.fit_churn_weights(examples_df) == {
        "intercept": pytest.approx(math.log(1 / 4))
    }


def test_watchlist_scores_current_activity_with_stored_model(
    spark, messy_sources, target
):
    model_table = Workspace(spark, messy_sources, target_dir=target).tables.churn_model
    model_table.replace(
        create_df(
            spark, "term string, weight double", [("intercept", 0), ("log_days", -1)]
        )
    )

    watchlist_df = churn.churn_watchlist(spark, messy_sources, target_dir=target)

    expected_active_days = {
        org: days for org, days, _ in fetch_churn_outcomes(messy_sources, "2025-06-30")
    }
    assert collect_by_key(watchlist_df, "org_id", "active_days") == expected_active_days
    columns = ["active_days", "arr", "churn_probability", "arr_at_stake"]
    for days, arr, probability, arr_at_stake in collect_rows(watchlist_df, *columns):
        assert probability == pytest.approx(1 / (1 + days))
        assert arr_at_stake == pytest.approx(probability * max(arr or 0, 0))
    assert model_table.version() == 1


@pytest.mark.parametrize(
    "sources", ["messy_sources", "sample_sources", "large_sources"]
)
def test_arr_loss_weights_match_numpy_logistic_regression(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    query = """
        SELECT
            1, active_days / 91, if(seats = 0, 0, least(user_days / (seats * active_days), 1)),
            ai_share, log10(arr / 100000), CAST(later_arr < arr AS INT)
        FROM revenue_outcomes
    """
    examples = np.array(
        fetch_sql_rows(source_dir, "revenue_outcomes", query), dtype=float
    )
    x = examples[:, :-1]
    y = examples[:, -1]
    penalty = np.diag([0, 1, 1, 1, 1])
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )

    fitted_df = revenue_loss.arr_loss_weights(spark, source_dir)

    expected = dict(
        zip(["intercept", "usage", "engagement", "ai_share", "size"], weights)
    )
    assert collect_by_key(fitted_df, "term", "weight") == pytest.approx(
        expected, abs=1e-8
    )
    assert set(collect_rows(fitted_df, "case_count", "loss_count")) == {
        (len(y), y.sum())
    }


@pytest.mark.parametrize("sources", ["sample_sources", "large_sources"])
def test_segments_converge_and_explain_most_variance(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    rows = sorted(collect_rows(segments.org_usage_segments(spark, source_dir)))
    query = """
        SELECT sum(COLUMNS('^(issue|ai|frontend|kb)_events')) / sum(total_event_count)
        FROM daily_measures WHERE activity_date >= DATE '2025-04-01' GROUP BY org_id ORDER BY org_id
    """
    profiles = np.array([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    expected = np.array(fetch_sql_rows(source_dir, "daily_measures", query))
    assert profiles[:, :4] == pytest.approx(expected)
    assert profiles.sum(axis=1) == pytest.approx(1)

    sizes = [(labels == label).sum() for label in range(1, 6)]
    assert (
        sizes == sorted(sizes, reverse=True)
        and sizes[-1] > 0
        and sum(sizes) == len(rows)
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        < 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_segments_do_not_depend_on_row_order(spark):
    shares = np.random.default_rng(1).dirichlet(np.ones(5), size=200).tolist()
    profiles = [(str(i), *row) for i, row in enumerate(shares)]
    original_df = create_df(spark, PROFILES_SCHEMA, profiles)
    reversed_df = create_df(spark, PROFILES_SCHEMA, profiles[::-1])
    assert_results_equal(
        *(
            collect_result(segments.with_segment(df))
            for df in (original_df, reversed_df)
        )
    )


@pytest.mark.parametrize("different", [1, 3, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, different):
    shares = [0.0] * 40 + [0.1**n for n in range(different - 1)]
    profiles = [(str(n), share, 1 - share, 0, 0, 0) for n, share in enumerate(shares)]
    segmented_df = segments.with_segment(create_df(spark, PROFILES_SCHEMA, profiles))
    assignments = set(collect_rows(segmented_df, "issue_share", "segment"))
    assert len(assignments) == different
    assert {label for _, label in assignments} == set(range(1, min(different, 5) + 1))


def test_forecast_beats_trailing_mean_baseline(spark, large_sources):
    query = """
        SELECT org_id, (activity_date - DATE '2025-02-03') // 7, sum(total_event_count)
        FROM daily_measures WHERE activity_date >= DATE '2025-02-03' GROUP BY ALL
    """
    weekly_rows = fetch_sql_rows(large_sources, "daily_measures", query)
    volume = Counter(
        {(org, week): event_count for org, week, event_count in weekly_rows}
    )
    expected = [
        (
            org,
            date(2025, 2, 3) + timedelta(weeks=week),
            volume[org, week],
            sum(volume[org, prior_week] for prior_week in range(13, 17)) / 4,
        )
        for org in {org for org, week in volume if week < 17}
        for week in range(17, 21)
    ]

    rows = collect_rows(forecast.org_activity_forecast(spark, large_sources))

    assert sorted(row[:4] for row in rows) == sorted(expected)
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < 0.95 * np.abs(baseline - actual).mean()


def test_forecast_extrapolates_constant_usage_and_ignores_future_data(spark):
    start_date = date(2025, 2, 3)
    origin = date(2025, 6, 2)
    history = [("steady", start_date + timedelta(weeks=week), 16) for week in range(17)]
    history += [
        ("gone", start_date, 50),
        ("new", origin - timedelta(days=1), 9),
        ("undated", None, 1),
    ]
    future = [(org, origin, 1000) for org in ("steady", "gone", "only later")]

    for org_days in (history, history + future):
        forecast_df = forecast.forecast(
            create_df(spark, ORG_DAYS_SCHEMA, org_days), start_date, origin
        )
        assert Counter(collect_rows(forecast_df, "org_id", "forecast_events")) == {
            ("steady", 16): 4,
            ("gone", 0): 4,
            ("new", 9): 4,
        }


def brute_force_scores(usage):
    usage_by_org = defaultdict(dict)
    for org, feature, event_count in usage:
        usage_by_org[org][feature] = event_count
    top_feature = {
        org: min(org_usage, key=lambda f: (-org_usage[f], f))
        for org, org_usage in usage_by_org.items()
    }
    adopter_counts = Counter(feature for _, feature, _ in usage)
    for org, org_usage in usage_by_org.items():
        peers = [
            other for other in usage_by_org if top_feature[other] == top_feature[org]
        ]
        smoothed_counts = {
            feature: sum(feature in usage_by_org[peer] for peer in peers)
            + 10 * count / len(usage_by_org)
            for feature, count in adopter_counts.items()
            if feature not in org_usage
        }
        for rank, feature in enumerate(
            sorted(smoothed_counts, key=lambda f: (-smoothed_counts[f], f))[:3], start=1
        ):
            yield org, rank, feature, pytest.approx(
                smoothed_counts[feature] / (len(peers) + 10)
            )


def test_recommendations_match_brute_force_scores(spark):
    rng = np.random.default_rng(5)
    usage = [
        (f"org {org}", f"ai_{feature}", int(rng.integers(1, 4)))
        for org in range(40)
        for feature in rng.permutation(20)[: rng.choice([1, 1, 2, 3, 6, 18, 20])]
    ]
    recommendations_df = recommendations.recommend(
        create_df(spark, USAGE_SCHEMA, usage)
    )
    assert sorted(collect_rows(recommendations_df)) == sorted(brute_force_scores(usage))


def test_recommendation_hit_rate_is_at_least_popularity_baseline(spark, large_sources):
    query = """
        SELECT org_id, ai_feature_category, min(activity_date) < DATE '2025-06-01'
        FROM event_org_mapping
        WHERE starts_with(event, 'ai_') AND activity_date < DATE '2025-07-01' GROUP BY ALL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for org, feature, is_history in fetch_sql_rows(
        large_sources, "event_org_mapping", query
    ):
        (history if is_history else holdout)[org].add(feature)
    adopter_counts = Counter(
        feature for features in history.values() for feature in features
    )
    popular = sorted(
        adopter_counts, key=lambda feature: (-adopter_counts[feature], feature)
    )

    recommendations_df = recommendations.ai_feature_recommendations(
        spark, large_sources
    )

    for org, feature in collect_rows(recommendations_df, "org_id", "ai_feature"):
        recommended[org].add(feature)
    hits = baseline_hits = 0
    for org, features in history.items():
        unused = [feature for feature in popular if feature not in features]
        assert recommended[org] <= set(unused) and len(recommended[org]) == len(
            unused[:3]
        )
        hits += bool(recommended[org] & holdout[org])
        baseline_hits += bool(set(unused[:3]) & holdout[org])
    assert hits >= baseline_hits > 0


@pytest.mark.parametrize(
    "job",
    [
        churn.churn_risk_model,
        churn.churn_watchlist,
        forecast.org_activity_forecast,
        recommendations.ai_feature_recommendations,
        revenue_loss.arr_loss_weights,
        segments.org_usage_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_sources, job):
    assert collect_rows(job(spark, empty_sources)) == []
