"""Edge-case tests for reports, with hand-computed expected values. The run date is June 30."""

import json
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from orgpulse.catalog import discover_jobs
from orgpulse.quality.checks import evaluate
from orgpulse.quality.suites import reference_tier_suite
from orgpulse.sinks.warehouse import Warehouse
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import (
    account,
    at,
    change,
    delivery,
    create_df,
    organization,
    user,
    write_sources,
)

_uuid_counter = count()


def events(sender, *days, name="frontend:view", each=1):
    timestamps = [f"2025-{day}" for day in days for _ in range(each)]
    return [
        delivery(next(_uuid_counter), name, sender, timestamp)
        for timestamp in timestamps
    ]


def june_days_through(last_day):
    return [f"06-{day:02d}" for day in range(1, last_day + 1)]


def to_decimals(*values):
    return tuple(map(Decimal, values))


@pytest.fixture
def report(spark, tmp_path, target):
    def run_report(name, *args, **tables):
        source_dir = write_sources(tmp_path / name, **tables)
        return discover_jobs()[name](spark, source_dir, *args, target_dir=target)

    return run_report


def test_support_load_durations_ignore_events_before_issue_opened(report):
    issues = {
        1: {"09:00": "replied", "10:00": "opened"},
        2: {
            "10:00": "opened",
            "10:10": "replied",
            "10:40": "replied",
            "12:00": "resolved",
        },
        3: {
            "09:50": "replied",
            "09:55": "resolved",
            "10:00": "opened",
            "10:50": "replied",
        },
        4: {"10:00": "opened"},
        5: {"10:00": "opened", "10:00:00": "replied"},
        6: {"10:00": "replied"},
    }
    raw_events = [
        delivery(next(_uuid_counter), f"issue:{action}", "org-a", f"2025-06-20 {time}")
        | {"properties": json.dumps({"issue_no": issue_no})}
        for issue_no, history in issues.items()
        for time, action in history.items()
    ]
    support_load_df = report("org_support_load", product_events=raw_events)
    assert collect_rows(support_load_df) == [
        ("a", 5, 3, 1, 2, (10 + 50 + 0) / 3, 120.0)
    ]


def test_measured_engagement_replaces_assumed_85_percent(report):
    users = [user(f"{org}{i}", org) for org in "ab" for i in range(20)]
    names_by_org = {
        "a": ["ai_x:y"] * 17 + ["other"] * 3,
        "b": ["ai_x:y", "other", "other"],
    }
    raw_events = [
        event
        for org, event_names in names_by_org.items()
        for i, name in enumerate(event_names)
        for event in events(f"{org}{i}", "05-31", name=name)
    ]
    raw_events += events("b0", "07-09", name="ai_z:y", each=7) + events("b9", "05-30")
    tables = {"product_events": raw_events, "product_users": users}
    scores_df = report("ai_adoption_with_measured_engagement", **tables)
    assert collect_by_key(scores_df, "org_id", *scores_df.columns[-6:]) == {
        "a": (Decimal("62.5"), "Growing", 20, *to_decimals("85", "62.5"), "Growing"),
        "b": (Decimal("63.5"), "Growing", 3, *to_decimals("33.33", "48.0"), "At-Risk"),
    }


def test_health_score_uses_measured_support_and_renewal(report):
    ratings = [
        (1, 1, "06-30"),
        (1, 1, "06-30"),
        (2, 2, "04-01"),
        (3, 5, "03-31"),
        (4, 9, "06-01"),
    ]
    surveys = [
        {
            "response_id": n,
            "organization_id": " a",
            "score": score,
            "responded_at": at(f"2025-{d}"),
        }
        for n, score, d in ratings
    ]
    renewals = [("a1", "07-30", None), ("a1", "12-31", True), ("a2", "12-31", False)]
    renewals += [("b1", "06-29", False), ("c1", "07-01", False), ("c1", "07-31", False)]
    terms = [
        {
            "account_id": account_id,
            "renews_at": at(f"2025-{day}"),
            "is_cancelled": cancelled,
        }
        for account_id, day, cancelled in renewals
    ]
    health_df = report(
        "health_score_with_support_and_renewal",
        product_events=[
            event for org in "abcd" for event in events(f"org-{org}", "06-20")
        ],
        crm_accounts=[
            account(account_id, account_id[0])
            for account_id in ("a1", "a2", "b1", "c1")
        ],
        support_surveys=surveys,
        account_terms=terms,
    )
    columns = [
        "days_to_renewal",
        "support_component",
        "renewal_component",
        "health_score",
    ]
    assert collect_by_key(health_df, "org_id", *columns) == {
        "a": (30, *to_decimals("12.6", "5", "57.9")),
        "b": (-1, *to_decimals("17", "0", "57.3")),
        "c": (31, *to_decimals("17", "7.5", "64.8")),
        "d": (None, *to_decimals("17", "10", "67.3")),
    }


def test_reference_tiers_quality_checks_and_shortlist(report):
    customers = {
        "ready": (28, 150_001, "Tier 1"),
        "large": (16, 150_001, "Tier 2"),
        "small": (28, 150_000, "Tier 3"),
        "free": (28, 0, "Not Ready"),
        "seatless": (1, 900_000, "Not Ready"),
    }
    tables = {
        "product_events": [
            event
            for org, (days, *_) in customers.items()
            for event in events(f"org-{org}", *june_days_through(days))
        ],
        "product_users": [user(org, org) for org in customers if org != "seatless"],
        "crm_accounts": [
            account(org, org, arr) for org, (_, arr, _) in customers.items()
        ],
    }
    tiers = collect_by_key(
        report("reference_tier_assignment", **tables), "org_id", "reference_tier"
    )
    assert tiers == {org: tier for org, (*_, tier) in customers.items()}
    checks_df = report("dq_reference_tier_report", **tables)
    assert collect_rows(checks_df, "rows_checked", "passed") == [(5, True)] * 3
    shortlist_df = report("reference_shortlist", 2, **tables)
    assert collect_by_key(shortlist_df, "shortlist_rank", "org_id") == {
        1: "ready",
        2: "large",
    }
    at_risk = collect_by_key(
        report("arr_at_risk", **tables), "retention_risk", "org_count", "total_arr"
    )
    assert at_risk == {
        "Low": (2, 300_001),
        "Medium": (1, 150_001),
        "High": (1, 900_000),
    }


def test_tier_checks_count_duplicates_nulls_and_invalid_values(spark):
    rows = [
        ("a", "Tier 1"),
        ("a", "tier 2"),
        (None, "Tier 3 "),
        (None, None),
        ("", "Not Ready"),
    ]
    tiers_df = create_df(spark, "org_id string, reference_tier string", rows)
    failures = collect_by_key(
        evaluate(reference_tier_suite(), tiers_df), "check_name", "failures"
    )
    assert failures == {"unique": 1, "not_null": 2, "accepted_values": 2}


def test_business_rules_flag_activity_before_creation_and_invalid_arr(report):
    checks_df = report(
        "dq_business_rules",
        product_events=events("org-a", "06-09", "06-10", "06-11")
        + events("org-b", *june_days_through(2)),
        product_orgs=[organization("a", created_at=at("2025-06-10 18:00"))],
        crm_accounts=[
            account("1", "a", -1.0),
            account("2", "b", 11.0, annualrevenue=10.0),
        ],
    )
    failures = collect_by_key(checks_df.filter("not passed"), "check_name", "failures")
    assert failures == {"after_creation": 1, "not_negative": 3, "within_revenue": 2}


def test_arr_bridge(report):
    def make_account(org, arr, segment="s"):
        return account(org, org, arr, segment__c=segment)

    before = [
        make_account("up", 100),
        make_account("down", 200),
        make_account("zero", 400),
        make_account("gone", 800),
    ]
    after = [
        make_account("up", 130, "other"),
        make_account("down", 150),
        make_account("zero", -5),
        make_account("new", 7),
    ]
    updates = [
        *map(change, count(), after),
        change(9, make_account("gone", 800), deleted=True),
    ]
    bridge_df = report("arr_bridge", crm_accounts=before, account_updates=updates)
    assert collect_rows(bridge_df) == [("s", 1500, 7, 30, 50, 1200, 287)]


def test_dormant_customers_are_inactive_for_more_than_30_days(report):
    last_seen = {
        "on time": "05-31",
        "late": "05-30",
        "long ago": "03-31",
        "future": "07-01",
    }
    dormant_df = report(
        "dormant_paying_customers",
        product_events=[
            e for org, day in last_seen.items() for e in events(f"org-{org}", day)
        ],
        crm_accounts=[account(org, org, 1) for org in [*last_seen, "never"]],
    )
    assert collect_by_key(dormant_df, "org_id", "days_silent", "in_scorecard") == {
        "late": (31, True),
        "long ago": (91, False),
        "future": (None, True),
        "never": (None, False),
    }


def test_weekly_growth_and_trend(report):
    raw_events = events("steady", "06-08", "06-09") + events(
        "back", "06-02", "06-29", "06-30"
    )
    tables = {
        "product_events": raw_events,
        "product_users": [user("steady", "a"), user("back", "a")],
    }
    growth_df = report("user_growth_accounting", **tables).drop("account_segment")
    assert {week.day: counts for week, *counts in collect_rows(growth_df)} == {
        2: [2, 2, 0, 0, 0],
        9: [1, 0, 1, 0, 1],
        16: [0, 0, 0, 0, 1],
        23: [1, 0, 0, 1, 0],
    }
    trend_df = report("org_weekly_trend", **tables).orderBy("week_start")
    weekly_rows = collect_rows(trend_df, "event_count", "change_ratio", "silent_weeks")
    assert weekly_rows == [(2, None, 0), (1, -0.5, 0), (0, -1.0, 1), (1, None, 0)]


def test_rolling_active_users_and_power_user_concentration(report):
    raw_events = events("u", "06-01", each=5) + events("v", "06-07", "06-08", "07-01")
    tables = {
        "product_events": raw_events
        + events("w", "06-30", each=2)
        + events("org-a", "06-30", each=9),
        "product_users": [user(user_id, "a") for user_id in "uvw"],
    }
    rolling_df = report("org_rolling_active_users", **tables).orderBy("activity_date")
    counts = collect_rows(rolling_df, "weekly_users", "monthly_users")
    assert counts == [(1, 1), (2, 2), (1, 2), (1, 3), (2, 2)]
    assert collect_rows(report("power_user_concentration", **tables)) == [
        ("a", 10, 3, "u", 0.5, 2)
    ]


def test_event_reconciliation_version_audit_and_late_arrivals(report):
    def make_later_delivery(uuid, **kwargs):
        return delivery(uuid, extracted="2025-06-23", **kwargs)

    raw_events = [
        delivery("moved"),
        make_later_delivery("moved", happened="2025-06-24"),
    ]
    raw_events += [
        delivery("survivor"),
        make_later_delivery("survivor", flagged=True),
        make_later_delivery("gone", flagged=True),
    ]
    raw_events += [make_later_delivery("stray", sender="nobody"), delivery("plain")]
    reconciliation_df = report("event_reconciliation", product_events=raw_events)
    assert sorted(collect_rows(reconciliation_df)) == [
        (date(2025, 6, 20), 3, 0, 1, 0, 2),
        (date(2025, 6, 23), 4, 2, 0, 1, 1),
    ]
    assert sorted(
        collect_rows(report("event_version_audit", product_events=raw_events))
    ) == [
        ("gone", 1, 1, 0, 0, "deleted"),
        ("moved", 2, 0, 2, 2, "kept"),
        ("survivor", 2, 1, 1, 1, "survives_delete"),
    ]
    lags_df = report("late_arrival_profile", product_events=raw_events)
    assert collect_by_key(lags_df, "lag_days", "cumulative_share") == {
        -1: 0.25,
        0: 0.75,
        3: 1.0,
    }


def test_health_drivers_and_history(report):
    # Sixteen active days; the earliest falls outside the 90-day window on the last Monday.
    raw_events = events("org-a", "03-31", *june_days_through(15))
    drivers_df = report("health_score_drivers", product_events=raw_events)
    assert collect_rows(drivers_df, "active_days", "days_to_next_band") == [(15, 1)]
    history_df = report("health_score_history", 2, product_events=raw_events).orderBy(
        "score_date"
    )
    assert collect_rows(
        history_df, "health_score", "score_change", "risk_worsened"
    ) == [
        (Decimal("74.3"), None, False),
        (*to_decimals("67.3", "-7"), True),
    ]


def test_anomalies_require_more_than_fourfold_change_from_baseline(report):
    mondays = ("06-02", "06-09", "06-16", "06-23")
    raw_events = []
    for org, latest_count in {"spike": 81, "high": 80, "low": 5, "drop": 4}.items():
        raw_events += events(f"org-{org}", *mondays, each=20) + events(
            f"org-{org}", "06-30", each=latest_count
        )
    anomalies_df = report("org_volume_anomalies", product_events=raw_events)
    assert collect_by_key(anomalies_df, "org_id", "direction") == {
        "spike": "spike",
        "drop": "drop",
    }


def test_time_to_value_ignores_days_before_creation(report):
    raw_events = events("org-a", "04-30", "05-01", "05-30") + events(
        "org-a", "05-31", name="ai_x:y"
    )
    orgs = [organization("a", created_at=at("2025-05-01 23:00"))]
    milestones_df = report(
        "org_time_to_value", product_events=raw_events, product_orgs=orgs
    )
    assert collect_rows(milestones_df) == [("a", date(2025, 5, 1), 0, 30, None, 2)]


def test_cohorts_use_complete_weeks_and_split_by_first_week_ai_usage(report):
    raw_events = events("u", "06-02", name="ai_x:y") + events("u", "06-22")
    raw_events += events("v", "06-08") + events("v", "06-09", name="ai_x:y")
    raw_events += events("w", "02-02", "06-03", "06-30") + events("org-a", "05-05")
    users = [user(user_id, "a") for user_id in "uvw"]
    cohorts_df = report(
        "user_retention_cohorts", product_events=raw_events, product_users=users
    )
    cohorts = set(
        collect_rows(cohorts_df, "cohort_week", "used_ai_first_week", "cohort_size")
    )
    assert cohorts == {(date(2025, 6, 2), False, 2), (date(2025, 6, 2), True, 1)}
    retention_rows = collect_rows(
        cohorts_df.orderBy("used_ai_first_week", "week_number"), "retention"
    )
    assert [rate for (rate,) in retention_rows] == [1, 0.5, 0, 0] + [1, 0, 1, 0]


def test_revised_rules_exclude_old_activity_and_system_senders_and_use_actual_tenure(
    report,
):
    may_days = [f"05-{day:02d}" for day in range(19, 31)]
    creation_dates = {"a": "2024-05-31", "b": "2024-06-01"}
    raw_events = (
        events("u", *may_days, *june_days_through(16))
        + events("org-b", "06-20")
        + events("org-c", "05-30")
    )
    sensitivity_df = report(
        "readiness_rule_sensitivity",
        product_events=raw_events,
        product_users=[user("u", "a"), user("idle", "b")],
        product_orgs=[
            organization(org, created_at=at(day)) for org, day in creation_dates.items()
        ],
    )
    assert sorted(collect_rows(sensitivity_df)) == [
        ("a", *to_decimals("93.6", "85.8"), 13, *to_decimals("84.8", "82.7"), "Medium"),
        ("b", *to_decimals("77.8", "80.2"), 12, *to_decimals("67.3", "72.8"), "High"),
        ("c", *to_decimals("67.3", "76.6"), None, *to_decimals("67.3", "72.8"), "High"),
    ]


def test_arr_headroom_uses_median_of_all_paying_customers_in_segment(report):
    features_by_org = {"low": "xy", "high": "xy", "free": "xy", "growing": "x"}
    arr_by_org = {"low": 100, "growing": 200, "idle": 400, "high": 900, "free": 0}
    raw_events = [
        event
        for org, features in features_by_org.items()
        for feature in features
        for event in events(f"org-{org}", "06-20", name=f"ai_{feature}:used")
    ]
    accounts = [account(org, org, arr) for org, arr in arr_by_org.items()]
    accounts.append(account("apart", "apart", 5000, segment__c="other"))
    targets_df = report(
        "ai_expansion_targets", product_events=raw_events, crm_accounts=accounts
    )
    actual = collect_by_key(targets_df, "org_id", "segment_median_arr", "arr_headroom")
    assert actual == {"low": (300, 200), "high": (300, 0)}


def test_tier_transitions_compare_windows_overlapping_by_one_day(report):
    days_by_org = {
        "rising": ["05-10", "06-10"],
        "edge": ["05-31"],
        "gone": ["05-01"],
        "new": ["06-30"],
    }
    days_by_org["outside"] = ["04-30", "07-01"]
    raw_events = [
        e
        for org, days in days_by_org.items()
        for e in events(f"org-{org}", *days, name="ai_x:used")
    ]
    transitions_df = report(
        "adoption_tier_moves",
        product_events=raw_events + events("org-rising", "06-11", name="ai_y:used"),
        crm_accounts=[account("1", "rising", 70), account("2", "gone", -9)],
    )
    assert sorted(collect_rows(transitions_df)) == [
        ("Growing", "Adopter", 1, 70, 3.0),
        ("Growing", "Growing", 1, 0, 0.0),
        ("Growing", "None", 1, 0, None),
        ("None", "Growing", 1, 0, None),
    ]


def test_retention_risk_is_compared_with_next_month_arr(report):
    initial_arr = {
        "up": 100,
        "down": 200,
        "zero": 400,
        "gone": 800,
        "same": 50,
        "new": 9,
        "old": 9,
    }
    last_seen = dict.fromkeys(initial_arr, "05-31") | {
        "same": "03-02",
        "new": "06-01",
        "old": "03-01",
    }
    updated_accounts = [
        account(org, org, arr)
        for org, arr in {"up": 130, "down": 150, "zero": -5}.items()
    ]
    deletion = change(9, account("gone", "gone", 800), deleted=True)
    outcomes_df = report(
        "risk_versus_arr_outcome",
        product_events=[
            event
            for org, day in last_seen.items()
            for event in events(f"org-{org}", day)
        ],
        crm_accounts=[account(org, org, arr) for org, arr in initial_arr.items()],
        account_updates=[*map(change, count(), updated_accounts), deletion],
    )
    assert collect_rows(outcomes_df) == [("High", 5, 2, 1, 1, 1550, 330, 330 / 1550)]


def test_adoption_scorecard_migrates_legacy_schema(spark, report, target):
    legacy_schema = "org_id string, ai_event_count long, legacy_score int"
    Warehouse(spark, target).adoption.replace(
        create_df(spark, legacy_schema, [("a", 5, 1), ("old", 6, 1)])
    )
    raw_events = events("org-a", "06-20", name="ai_x:y")
    scorecard_df = report("fct_customer_ai_adoption_30d", product_events=raw_events)
    assert "legacy_score" not in scorecard_df.columns
    actual = collect_by_key(
        scorecard_df, "org_id", "ai_event_count", "ai_features_used"
    )
    assert actual == {"a": (1, "ai_x"), "old": (6, None)}
