"""Source row factories with sensible defaults, so tests specify only the relevant fields."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orgpulse.sources.schemas import SCHEMAS


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def delivery(
    uuid,
    event="issue:opened",
    sender="org-a",
    happened="2025-06-20 10:00",
    extracted="2025-06-20 11:00",
    flagged=False,
    properties=None,
) -> dict:
    return {
        "uuid": str(uuid),
        "event": event,
        "distinct_id": sender,
        "timestamp": at(happened),
        "properties": properties,
        "_airbyte_extracted_at": at(extracted),
        "_airbyte_meta": {"changes": "deleted" if flagged else None},
    }


def user(user_id, org_id, **extra_fields) -> dict:
    return {"id": user_id, "organization_id": org_id, **extra_fields}


def organization(org_id, **extra_fields) -> dict:
    return {"id": org_id, **extra_fields}


def account(account_id, org_id, arr=None, **extra_fields) -> dict:
    return {
        "id": account_id,
        "organization_id__c": org_id,
        "current_arr__c": arr,
        **extra_fields,
    }


def change(change_id, row, changed="2025-06-10", deleted=False) -> dict:
    return {
        "change_id": change_id,
        **row,
        "changed_at": at(changed),
        "is_deleted": deleted,
    }


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[table]), SCHEMAS[table])


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def write_sources(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables and return the source directory. Omitted tables are written empty."""
    source_dir = str(folder / "sources")
    for table in SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, []))
    return source_dir


def append_source_file(source_dir: str, table: str, rows: Iterable[dict]) -> Path:
    """Atomically add a Parquet file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), table_dir / "_landing")
    return (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
