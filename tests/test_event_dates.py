"""Tests for the bucketed date index that locates existing events for loads too large for a bitmap."""

from unittest.mock import patch

import pytest

from orgpulse.models.staging import STAGED_COLUMNS
from orgpulse.plans import builds, incremental
from orgpulse.sinks.event_dates import EventDateIndex
from orgpulse.sinks.files import Folder
from orgpulse.workspace import Workspace
from tests.support.compare import assert_matches_definition
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    delivery,
    create_df,
    append_source_file,
    create_source_df,
    write_sources,
)

INITIAL_EVENTS = [delivery(day, happened=f"2025-06-0{day}") for day in (1, 2, 3)]


@pytest.fixture
def work(spark, tmp_path, monkeypatch, no_broadcasts):
    """Return a workspace with staged events, where every load exceeds the bitmap threshold."""
    monkeypatch.setattr(incremental, "BITMAP_KEYS", 0)
    source_dir = write_sources(
        tmp_path, product_events=[*INITIAL_EVENTS, delivery(4, happened=None)]
    )
    work = Workspace(spark, source_dir, target_dir=str(tmp_path / "the team's target"))
    builds.build_staged_events(work)
    return work


def dates_of(work, *uuids):
    events_df = create_df(work.spark, "uuid string", [(str(uuid),) for uuid in uuids])
    return EventDateIndex(work.tables.staged_events).of(events_df)


def update_event_date(work, uuid, event_date):
    updated_event = delivery(uuid, happened=event_date, extracted="2025-06-30")
    append_source_file(work.sources.folder, "product_events", [updated_event])


def test_each_staged_version_is_indexed_once_and_only_the_load_is_shuffled(work):
    staged_table = work.tables.staged_events
    update_event_date(work, 1, "2025-06-09")
    incremental.refresh_staged_events(work)
    with patch.object(
        staged_table, "dates_of", wraps=staged_table.dates_of
    ) as dates_of_spy:
        assert dates_of(work, 1, 4, "unknown") == {"2025-06-01", "2025-06-09", None}
    plan = (
        dates_of_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "Bucketed: true" in plan and plan.count("Exchange") == 1 and "Sort" not in plan
    )
    assert (
        work.spark.read.parquet(f"{staged_table.path}/_event_dates/v1/entries").count()
        == 5
    )
    assert all(table.isTemporary for table in work.spark.catalog.listTables())


def test_interrupted_index_update_is_retried_and_full_build_resets_index(work):
    assert dates_of(work, 2) == {"2025-06-02"}
    update_event_date(work, 2, "2025-06-09")
    incremental.refresh_staged_events(work)
    with patch.object(Folder, "publish_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        dates_of(work, 2)
    assert dates_of(work, 2) == {"2025-06-02", "2025-06-09"}
    builds.build_staged_events(work)
    assert dates_of(work, 2) == {"2025-06-09"}
    assert (
        f"{work.tables.staged_events.path}/_event_dates/v1"
        in work.tables.unused_folders()
    )


def test_out_of_order_large_loads_match_full_build(work):
    events = generate_messy_tables(seed=3, bursts=60)["product_events"]
    append_source_file(work.sources.folder, "product_events", events)
    for batch in (events[0::3], events[1::3], events[2::3]):
        deliveries_df = create_source_df(work.spark, "product_events", batch)
        incremental.merge_deliveries(work.tables.staged_events, deliveries_df)
    staged_df = work.staged_events().select(*STAGED_COLUMNS)
    assert_matches_definition(staged_df, work.sources.folder, "stg_product_events")
