"""Merge the change logs and event feed into the source tables in SQL, as input for a full build."""

from collections.abc import Iterable
from pathlib import Path

from orgpulse.definitions import with_dependencies
from orgpulse.sources.schemas import MART_SOURCES
from tests.support.compare import run_sql
from tests.support.rows import write_sources

_MERGE_CHANGES_SQL = """
FROM (FROM {} UNION ALL BY NAME FROM {})
QUALIFY is_deleted IS NOT TRUE
    AND row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
"""
_MERGE_FEED_SQL = """-- uses: event_feed_load
FROM product_events
UNION ALL BY NAME
SELECT *, {'changes': if(is_flagged, 'flagged', NULL)} AS _airbyte_meta
FROM event_feed_load WHERE status = 'loaded'
"""
_MERGE_SQL_BY_TABLE = {
    "product_users": _MERGE_CHANGES_SQL.format("product_users", "user_updates"),
    "crm_accounts": _MERGE_CHANGES_SQL.format("crm_accounts", "account_updates"),
    "product_events": with_dependencies(_MERGE_FEED_SQL),
}


def write_merged_sources(
    source_dir: str,
    output_dir: Path,
    tables_to_merge: Iterable[str] = tuple(_MERGE_SQL_BY_TABLE),
) -> str:
    tables = {}
    for table in MART_SOURCES:
        result = run_sql(
            source_dir,
            _MERGE_SQL_BY_TABLE[table] if table in tables_to_merge else f"FROM {table}",
        )
        tables[table] = [
            dict(zip(dict(result.columns), row, strict=True)) for row in result.rows
        ]
    return write_sources(output_dir, **tables)
