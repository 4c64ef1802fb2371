"""Tests of the daily activity mart on a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orgpulse.plans.single_models import fct_org_daily_activity
from tests.support.compare import collect_rows
from tests.support.rows import account, at, delivery, organization, user, write_sources

DAY = date(2025, 6, 20)
NEXT_DAY = date(2025, 6, 21)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("mart")


@pytest.fixture(scope="module")
def mart(spark, folder):
    uuids = count()

    def make_events(num_events, event_name, sender, event_time=str(DAY)):
        return [
            delivery(next(uuids), event_name, sender, event_time)
            for _ in range(num_events)
        ]

    org_c_user_ids = [f"c{i}" for i in range(200)]
    source_dir = write_sources(
        folder,
        product_events=[
            *make_events(2, "issue:opened", "ann"),
            *make_events(2, "knowledge_base:read", "bob"),
            *make_events(1, "ai_reply:accepted", "bob"),
            *make_events(3, None, "org-a"),
            *make_events(1, None, "ann", str(NEXT_DAY)),
            *make_events(2, "frontend:view", "ann", None),
            *(
                row
                for sender in [*org_c_user_ids, "c0"]
                for row in make_events(1, "x", sender)
            ),
        ],
        product_users=[
            user("ann", "a"),
            user("bob", "a"),
            *(user(user_id, "C") for user_id in org_c_user_ids),
        ],
        product_orgs=[
            organization("a", name=" Acme", domain="acme.example"),
            organization("idle"),
        ],
        crm_accounts=[
            account("k1", "a", 500.0, name="second", industry="Retail"),
            account("K2", "a", 100.0, name="main"),
        ],
    )
    return fct_org_daily_activity(spark, source_dir, target_dir=str(folder / "target"))


@pytest.fixture(scope="module")
def days(mart):
    return {
        (row["org_id"], row["activity_date"]): row for row in mart.toArrow().to_pylist()
    }


def test_rows_are_sorted_by_date_descending_with_null_dates_grouped_last(mart):
    expected = [("a", NEXT_DAY), ("C", DAY), ("a", DAY), ("a", None)]
    assert collect_rows(mart, "org_id", "activity_date") == expected


def test_active_day_has_expected_values_in_all_columns(days):
    assert days["a", DAY] == {
        "org_id": "a",
        "org_name": " Acme",
        "org_domain": "acme.example",
        "org_created_date": None,
        "activity_date": DAY,
        "total_event_count": 8,
        "unique_user_count": 3,
        "distinct_event_types": 3,
        "distinct_feature_categories": 4,
        "top_event_type": "knowledge_base:read",
        "top_event_count": 2,
        "avg_events_per_user": Decimal("2.67"),
        "issue_events": 2,
        "ai_events": 1,
        "frontend_events": 0,
        "kb_events": 2,
        "feature_categories_used": "AI Features, Issue Management, Knowledge Base, Other",
        "salesforce_account_name": "main",
        "industry": None,
        "account_segment": None,
        "seat_tier": None,
        "current_arr": 100.0,
        "annualrevenue": None,
        "is_paying_customer": True,
        "_loaded_at": at("2025-06-30 23:00"),
    }


def test_top_event_is_null_when_all_event_names_are_null(days):
    row = days["a", NEXT_DAY]
    assert (row["top_event_type"], row["top_event_count"]) == (None, None)
    assert (row["total_event_count"], row["distinct_event_types"]) == (1, 0)


def test_avg_events_per_user_rounds_half_up(days):
    assert days["C", DAY]["avg_events_per_user"] == Decimal("1.01")


def test_unknown_organization_has_null_attributes_and_is_not_paying(days):
    row = days["C", DAY]
    assert (row["org_name"], row["current_arr"], row["is_paying_customer"]) == (
        None,
        None,
        False,
    )


def test_files_are_partitioned_by_date_and_sorted_by_organization(mart, folder):
    (file,) = Path(folder, "target").rglob(f"activity_date={DAY}/*.parquet")
    assert pq.ParquetFile(file).read()["org_id"].to_pylist() == ["C", "a"]
    assert len(mart.inputFiles()) == 3
