"""Tests for event deduplication, categorization and organization mapping."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from orgpulse.functions.events import (
    AI,
    FRONTEND,
    ISSUES,
    KNOWLEDGE_BASE,
    OTHER,
    event_category,
)
from orgpulse.models.staging import (
    map_events,
    stage_events,
    stage_users,
    stage_with_properties,
)
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import at, delivery, create_df, create_source_df, user

LATER_DATE = "2025-06-21"


@pytest.fixture
def stage(spark):
    return lambda *rows: stage_events(create_source_df(spark, "product_events", rows))


def test_deduplication_keeps_latest_non_deleted_record(stage):
    staged_df = stage(
        delivery("corrected", "first"),
        delivery("corrected", "second", extracted=LATER_DATE),
        delivery("deleted later", "first"),
        delivery("deleted later", "second", extracted=LATER_DATE, flagged=True),
        delivery("only flagged", flagged=True),
        *[delivery("copied", "first") | {"_airbyte_meta": None}] * 3,
    )
    assert collect_by_key(staged_df, "uuid", "event") == {
        "corrected": "second",
        "deleted later": "first",
        "copied": "first",
    }


def test_extraction_ties_break_by_timestamp_name_then_sender_with_nulls_last(stage):
    staged_df = stage(
        *(
            delivery("time", "x", "x", timestamp)
            for timestamp in [None, "2025-06-01", LATER_DATE]
        ),
        *(delivery("name", name, "x", None) for name in [None, "a", "B"]),
        *(delivery("sender", None, sender, None) for sender in [None, "𝒜", "ｚ"]),
    )
    assert collect_by_key(staged_df, "uuid", "timestamp", "event", "distinct_id") == {
        "time": (at(LATER_DATE), "x", "x"),
        "name": (None, "B", "x"),
        "sender": (None, None, "ｚ"),
    }


def test_event_category_uses_first_matching_pattern(spark):
    expected = {
        "issue:ai_triaged": (ISSUES, ISSUES),
        "ai_reply:suggested": (AI, AI),
        "frontend:ai_panel": (AI, AI),
        "frontend:view": (FRONTEND, FRONTEND),
        "frontend:detail": (AI, FRONTEND),
        "email:sent": (AI, OTHER),
        "knowledge_base:read": (KNOWLEDGE_BASE, KNOWLEDGE_BASE),
        "knowledge-base:read": (KNOWLEDGE_BASE, OTHER),
        "knowledge🔍base:read": (KNOWLEDGE_BASE, OTHER),
        "knowledgebase:read": (OTHER, OTHER),
        **dict.fromkeys(["AI_x", "bonsai", " issue:x", "", None], (OTHER, OTHER)),
    }
    name_col = col("name")
    categories_df = create_df(
        spark, "name string", [[name] for name in expected]
    ).withColumns(
        {
            "usual": event_category(name_col),
            "strict": event_category(name_col, strict=True),
        }
    )
    assert collect_by_key(categories_df, "name", "usual", "strict") == expected


def test_org_id_is_parsed_from_system_sender_id(stage):
    expected = {
        "org-abc": ("abc", "system_level"),
        "org-": ("", "system_level"),
        "org-org-1": ("org-1", "system_level"),
        "ORG-abc": (None, "user_level"),
        None: (None, "user_level"),
    }
    staged_df = stage(
        *(delivery(n, sender=sender) for n, sender in enumerate(expected))
    )
    assert (
        collect_by_key(staged_df, "distinct_id", "org_id_direct", "event_source")
        == expected
    )


def test_activity_date_rolls_over_at_midnight(stage):
    timestamps = ["2025-06-20 23:59:59.999999", "2025-06-21", None]
    staged_df = stage(
        *(delivery(n, happened=timestamp) for n, timestamp in enumerate(timestamps))
    )
    activity_dates = collect_by_key(staged_df, "uuid", "activity_date")
    assert activity_dates == {"0": date(2025, 6, 20), "1": date(2025, 6, 21), "2": None}


def test_org_prefix_overrides_user_lookup_and_unmatched_events_are_dropped(
    spark, stage
):
    users = [
        user("u", "b", is_deactivated=True),
        user("org-a", "b"),
        user("loner", None),
    ]
    senders = ["u", "org-a", "org-", "loner", "stranger", "U", None]
    mapped_df = map_events(
        stage(*(delivery(n, sender=sender) for n, sender in enumerate(senders))),
        stage_users(create_source_df(spark, "product_users", users)),
    )
    assert collect_by_key(mapped_df, "distinct_id", "org_id") == {
        "u": "b",
        "org-a": "a",
        "org-": "",
    }


def test_ai_events_are_tagged_with_feature_category(spark, stage):
    expected = {
        "ai_reply:draft:v2": (1, "ai_reply"),
        "ai_ping": (1, "ai_ping"),
        "email:sent": (1, "email"),
        "issue:ai_triaged": (0, None),
        None: (0, None),
    }
    staged_df = stage(*(delivery(n, name) for n, name in enumerate(expected)))
    mapped_df = map_events(
        staged_df, stage_users(create_source_df(spark, "product_users", []))
    )
    assert (
        collect_by_key(mapped_df, "event", "is_ai_event", "ai_feature_category")
        == expected
    )


def test_properties_are_null_when_renamed_event_no_longer_matches_filter(spark):
    raw_events = [
        delivery(1, "wanted", properties="{}"),
        delivery(1, "other", extracted=LATER_DATE, properties="{}"),
        *(delivery(2, "wanted", properties=payload) for payload in [None, "{}", "[]"]),
    ]
    staged_df = stage_with_properties(
        create_source_df(spark, "product_events", raw_events), col("event") == "wanted"
    )
    assert sorted(collect_rows(staged_df, "event", "properties")) == [
        ("other", None),
        ("wanted", "[]"),
    ]
