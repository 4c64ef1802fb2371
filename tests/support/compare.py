"""Helpers for comparing Spark results with each other and with the SQL definitions."""

import math
from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orgpulse.definitions import build_definition_sql, with_dependencies
from orgpulse.sources.schemas import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@dataclass(frozen=True)
class QueryResult:
    columns: list[tuple[str, str]]
    rows: list[tuple]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, key: str, *value_columns: str) -> dict:
    """Map each row's unique ``key`` to a tuple of ``value_columns``, or to a scalar for a single column."""
    rows = collect_rows(df, key, *value_columns)
    values_by_key = {
        row[0]: row[1:] if len(value_columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_result(df: DataFrame) -> QueryResult:
    return QueryResult(df.dtypes, collect_rows(df))


def run_sql(source_dir: str, query: str) -> QueryResult:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        relation = connection.sql(query)
        dtypes = (str(dtype).lower() for dtype in relation.types)
        columns = list(
            zip(
                relation.columns,
                (_DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes),
            )
        )
        return QueryResult(columns, relation.fetchall())


def run_definition(source_dir: str, name: str) -> QueryResult:
    return run_sql(source_dir, build_definition_sql(name))


def fetch_sql_rows(source_dir: str, dependencies: str, query: str) -> list[tuple]:
    """Return the rows of a query over the source tables and the SQL definitions in ``dependencies``."""
    return run_sql(
        source_dir, with_dependencies(f"-- uses: {dependencies}\n{query}")
    ).rows


def assert_results_equal(actual: QueryResult, expected: QueryResult) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert actual.columns == expected.columns
    sort_key_indices = [
        index for index, (_, dtype) in enumerate(actual.columns) if dtype != "double"
    ]

    def sort_rows(result: QueryResult) -> list[tuple]:
        return sorted(
            result.rows,
            key=lambda row: repr([row[index] for index in sort_key_indices]),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual.rows) == len(expected.rows)


def assert_matches_definition(df: DataFrame, source_dir: str, name: str) -> None:
    assert_results_equal(collect_result(df), run_definition(source_dir, name))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
