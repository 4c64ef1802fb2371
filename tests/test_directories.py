"""Tests of merging the user and account change logs."""

from orgpulse.plans.directories import account_context_refresh, users_merge
from orgpulse.workspace import Workspace
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import (
    account,
    change,
    delivery,
    append_source_file,
    user,
    write_sources,
)
from tests.support.stops import stopping


def test_merge_applies_only_the_latest_change_per_user(spark, tmp_path, target):
    source_dir = write_sources(
        tmp_path,
        product_users=[
            user(user_id, "a") for user_id in ("still", "tied", "back", "gone")
        ],
        user_updates=[
            change(2, user("tied", None)),
            *[change(1, user("tied", "b"))] * 2,
            change(9, user("back", "a"), "2025-06-01", deleted=True),
            change(3, user("back", "c"), "2025-06-02"),
            change(4, user("gone", "a"), deleted=True),
            change(5, user("never there", "a"), deleted=True),
            change(6, user("new", "d")),
        ],
    )
    expected = {
        "still": ("a", "unchanged"),
        "tied": (None, "updated"),
        "back": ("c", "updated"),
        "new": ("d", "inserted"),
    }

    def run_merge():
        merged_df = users_merge(spark, source_dir, target_dir=target)
        return collect_by_key(merged_df, "id", "organization_id", "origin")

    assert run_merge() == expected
    append_source_file(
        source_dir, "user_updates", [change(7, user("gone", "z"), "2025-06-01")]
    )
    assert run_merge() == expected


def test_failed_merge_preserves_previous_user_directory_version(
    spark, tmp_path, target
):
    source_dir = write_sources(
        tmp_path,
        product_users=[user("u", "a")],
        user_updates=[change(1, user("u", "b"))],
    )
    with stopping("user_directory", version=2):
        users_merge(spark, source_dir, target_dir=target)
    assert collect_rows(Workspace(spark, source_dir, target_dir=target).users()) == [
        ("u", "a")
    ]


def test_account_changes_propagate_to_mart_on_retry_after_failure(
    spark, tmp_path, target
):
    dates_by_org = {"a": "2025-06-01", "b": "2025-06-02", "c": "2025-06-03"}
    source_dir = write_sources(
        tmp_path,
        product_events=[
            delivery(org_id, "x", f"org-{org_id}", day)
            for org_id, day in dates_by_org.items()
        ],
        crm_accounts=[account("1", "a", 10.0), account("2", "c", 30.0)],
        account_updates=[change(1, account("1", "b", 20.0))],
    )
    with stopping("fct_org_daily_activity", version=2):
        account_context_refresh(spark, source_dir, target_dir=target)
    append_source_file(
        source_dir,
        "product_events",
        [delivery("not counted yet", "x", "org-b", dates_by_org["b"])],
    )

    account_context_refresh(spark, source_dir, target_dir=target)

    mart = Workspace(spark, source_dir, target_dir=target).tables.daily_activity
    columns = ["current_arr", "is_paying_customer", "total_event_count"]
    assert collect_by_key(mart.read(), "org_id", *columns) == {
        "a": (None, False, 1),
        "b": (20.0, True, 1),
        "c": (30.0, True, 1),
    }
    assert mart.dates_changed_since(1) == {dates_by_org["a"], dates_by_org["b"]}
