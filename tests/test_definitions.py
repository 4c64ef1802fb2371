"""Every job whose result SQL can state must give exactly that result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orgpulse.catalog import discover_jobs
from orgpulse.definitions import find_definition_files
from tests.support.compare import assert_matches_definition

JOBS = discover_jobs()
DEFINED = sorted(JOBS.keys() & find_definition_files().keys())


@pytest.fixture(scope="module", params=["messy", "sample", "empty"])
def comparisons(request, spark):
    """Start the selected comparisons side by side, since one small job leaves most cores idle."""
    source_dir = request.getfixturevalue(f"{request.param}_sources")
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_gives_its_defined_result.__name__
    ]

    def compare(name):
        assert_matches_definition(JOBS[name](spark, source_dir), source_dir, name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in dict.fromkeys(selected)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED)
def test_job_gives_its_defined_result(comparisons, name):
    comparisons[name].result()


def test_only_jobs_with_tests_of_their_own_lack_a_definition():
    assert JOBS.keys() - set(DEFINED) == {
        "ai_feature_recommendations",
        "ai_path_probability",
        "approx_active_users",
        "approx_engagement_quantiles",
        "approx_heavy_senders",
        "arr_loss_weights",
        "churn_risk_model",
        "churn_watchlist",
        "org_activity_forecast",
        "org_daily_backfill",
        "org_usage_segments",
        "resumable_build",
        "warehouse_catch_up",
    }
