"""Tests for the data quality checks, using rows that violate them."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orgpulse.operators.keys import KeyViolationError
from orgpulse.plans.single_models import dim_organizations, stg_users
from orgpulse.quality.checks import (
    CheckSuite,
    accepted_range,
    accepted_values,
    evaluate,
    failing_rows,
    not_null,
)
from orgpulse.sources.tables import Sources, SourceSchemaError
from tests.support.compare import collect_by_key, collect_rows
from tests.support.rows import create_df, organization, user, write_sources

ROWS = [
    ("thrice", 0, "x"),
    ("thrice", 10, None),
    ("thrice", 11, "X"),
    (None, None, "x"),
    (None, None, "x"),
    ("", -1, ""),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "id string, size int, kind string", ROWS)


@pytest.fixture
def suite(spark):
    checks = [
        not_null("id"),
        accepted_range("size", 0, 10),
        accepted_values("kind", ["x", "y"]),
    ]
    return CheckSuite("things", ["id"], checks)


def test_range_bounds_and_nulls_pass_and_duplicates_count_once_per_key(suite, rows):
    assert collect_by_key(
        evaluate(suite, rows), "check_name", "failures", "passed"
    ) == {
        "unique": (1, False),
        "not_null": (2, False),
        "accepted_range": (2, False),
        "accepted_values": (2, False),
    }


def test_composite_key_check_treats_nulls_as_equal(rows):
    result_df = evaluate(CheckSuite("things", ["id", "size"], []), rows)
    assert collect_rows(result_df) == [
        ("things", "unique_combination", "id,size", 1, len(ROWS), False)
    ]


def test_empty_model_passes_every_check(suite, rows):
    assert (
        collect_rows(evaluate(suite, rows.limit(0)), "failures", "passed")
        == [(0, True)] * 4
    )


def test_failing_rows_lists_row_once_per_failed_check(suite, rows):
    assert Counter(
        collect_rows(failing_rows(suite, rows), "row_id", "column_name")
    ) == {
        ("thrice", "size"): 1,
        ("thrice", "kind"): 1,
        (None, "id"): 2,
        ("", "size"): 1,
        ("", "kind"): 1,
    }


@pytest.mark.parametrize("job", [stg_users, dim_organizations])
def test_dimension_with_duplicate_key_is_rejected(spark, tmp_path, job):
    source_dir = write_sources(
        tmp_path,
        product_users=[user("u", "a")] * 2,
        product_orgs=[organization("a")] * 2,
    )
    with pytest.raises(KeyViolationError):
        job(spark, source_dir)


def test_schema_validation_reports_all_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    invalid_table = pa.table({"ID": ["a"], "name": [1], "domain": ["x"], "extra": [1]})
    pq.write_table(invalid_table, tmp_path / "product_orgs.parquet")
    with pytest.raises(SourceSchemaError) as exc_info:
        Sources(spark, str(tmp_path)).validate(["product_orgs"])
    assert str(exc_info.value) == (
        "product_orgs.name is bigint, but declared as string; product_orgs.created_at is missing"
    )
