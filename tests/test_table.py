"""Check that table writes are atomic and modify only the targeted rows and partitions."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException

from orgpulse.operators.keys import KeyViolationError
from orgpulse.sinks.files import Folder
from orgpulse.sinks.scratch import materialize, new_scratch_path, scratch_scope
from orgpulse.sinks.table import Table
from orgpulse.sinks.warehouse import Warehouse
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import create_df
from tests.support.stops import stopping

FIRST = date(2025, 6, 1)
SECOND = date(2025, 6, 2)
ANCIENT = date(1, 1, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id string, day date", values)


@pytest.fixture
def keyed(spark, target):
    return Table(spark, f"{target}/keyed", ["id"])


@pytest.fixture
def dated(spark, target):
    return Table(spark, f"{target}/dated", ["id"], "day", ["id"])


def test_read_raises_when_table_is_not_built(keyed):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        keyed.read()


def test_empty_table_preserves_schema(dated, rows):
    dated.replace(rows())
    assert dated.read().dtypes == rows().dtypes and collect_rows(dated.read()) == []


def test_full_overwrite_preserves_snapshot_for_existing_readers(dated, rows):
    dated.replace(rows(("a", FIRST), ("b", None)))
    snapshot_df = dated.read()
    dated.replace(rows(("c", SECOND)))
    assert collect_by_key(dated.read(), "id", "day") == {"c": SECOND}
    assert collect_by_key(snapshot_df, "id", "day") == {"a": FIRST, "b": None}


def test_partition_overwrite_drops_empty_partitions_without_rewriting_others(
    dated, rows
):
    dated.replace(rows(("a", FIRST), ("b", SECOND), ("c", None), ("d", ANCIENT)))
    original_files = dated.read({"0001-01-01"}).inputFiles()

    dated.replace(rows(("e", FIRST)), {"2025-06-01", "2025-06-02", None})

    assert collect_by_key(dated.read(), "id", "day") == {"e": FIRST, "d": ANCIENT}
    assert dated.read({"0001-01-01"}).inputFiles() == original_files != []
    assert dated.dates_changed_since(1) == {"2025-06-01", "2025-06-02", None}
    assert collect_rows(dated.read_added_since(1)) == [("e", FIRST)]
    assert len(dated.unused_folders()) == 3


def test_upsert_updates_inserts_and_preserves_unmatched_rows(keyed, rows):
    keyed.upsert(rows(("a", FIRST), ("b", FIRST)))
    for _ in range(2):
        keyed.upsert(rows(("b", None), ("c", SECOND)))
        assert collect_by_key(keyed.read(), "id", "day") == {
            "a": FIRST,
            "b": None,
            "c": SECOND,
        }


def test_upsert_adopts_incoming_schema(spark, keyed):
    keyed.upsert(create_df(spark, "id string, dropped int, widened int", [("a", 1, 2)]))
    keyed.upsert(
        create_df(spark, "id string, widened long, added string", [("b", 3, "x")])
    )
    assert keyed.read().dtypes == [
        ("id", "string"),
        ("widened", "bigint"),
        ("added", "string"),
    ]
    assert sorted(collect_rows(keyed.read())) == [("a", 2, None), ("b", 3, "x")]


def test_insert_missing_skips_existing_keys(dated, rows):
    dated.insert_missing(rows(("a", FIRST), (None, FIRST)))
    dated.insert_missing(rows(("a", FIRST), (None, FIRST), ("b", FIRST)))
    assert collect_by_key(dated.read(), "id", "day").keys() == {"a", None, "b"}


@pytest.mark.parametrize("bad", [[("b", FIRST), ("b", SECOND)], [(None, FIRST)]])
def test_key_violation_leaves_table_unchanged(keyed, rows, bad):
    keyed.upsert(rows(("a", FIRST)))
    with pytest.raises(KeyViolationError, match="keyed has a repeated or null key"):
        keyed.upsert(rows(*bad))
    assert collect_rows(keyed.read()) == [("a", FIRST)]


def test_interrupted_write_leaves_rows_and_metadata_unchanged(keyed, rows):
    keyed.replace(rows(("a", FIRST)), notes={"step": 1, "kept": True})
    with stopping("keyed", version=2):
        keyed.upsert(rows(("a", SECOND)), notes={"step": 2})
    assert (collect_rows(keyed.read()), keyed.notes()["step"]) == ([("a", FIRST)], 1)
    assert len(keyed.unused_folders()) == 1

    keyed.upsert(rows(("a", SECOND)), notes={"step": 2})
    assert (collect_rows(keyed.read()), keyed.notes()) == (
        [("a", SECOND)],
        {"step": 2, "kept": True},
    )


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, dated, rows):
    for _ in range(2):
        dated.replace(rows(("a", FIRST)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(dated.path)


def test_compaction_limits_file_count_and_preserves_incremental_reads(dated, rows):
    for row_id in range(14):
        version = dated.version()
        dated.append(rows((str(row_id), FIRST)))
        assert collect_rows(dated.read_added_since(version)) == [(str(row_id), FIRST)]
    assert (dated.read().count(), len(dated.read().inputFiles())) == (14, 4)


def test_latest_version_lookup_uses_few_filesystem_calls(keyed):
    commits_dir = Path(keyed.path, "_commits")
    commits_dir.mkdir(parents=True)
    for version in range(1, 8641):
        (commits_dir / f"{version:010d}.json").touch()
    with patch.object(Folder, "has", autospec=True, side_effect=Folder.has) as mock_has:
        assert keyed.version() == 8640 and mock_has.call_count < 30
        mock_has.reset_mock()
        assert keyed.version() == 8640 and mock_has.call_count == 1


def test_scratch_scope_deletes_temporary_tables_unless_retained(spark):
    with scratch_scope() as retain:
        temp_df = materialize(spark.range(3, numPartitions=1))
        retained_df = retain(temp_df)
    (file,) = temp_df.inputFiles()
    assert not Path(file.removeprefix("file://")).exists() and retained_df.count() == 3


def test_two_writers_cannot_publish_same_commit(spark, target):
    folder = Folder(spark, target)
    folder.publish_text("commit.json", "ünë")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit.json", "other")
    assert (folder.names(), folder.read_text("commit.json")) == (["commit.json"], "ünë")


def test_stored_tables_can_be_queried_in_sql(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.users.replace(create_df(spark, "user_id string", [["u"]]))
    warehouse.create_views()
    assert collect_rows(spark.sql("SELECT * FROM stg_users")) == [("u",)]


def test_materialize_writes_to_shared_scratch_directory(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert str(Path(new_scratch_path(spark).removeprefix("file:")).parent) in file


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/orgpulse-")
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
