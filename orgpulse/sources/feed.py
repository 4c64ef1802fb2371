"""Parse landed JSON lines into raw events. Invalid lines get a reason and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    lit,
    regexp_extract,
    right,
    struct,
    when,
)

from orgpulse.functions.basics import first_match
from orgpulse.functions.events import EXTRACTED_AT
from orgpulse.functions.json_objects import (
    protect_numbers,
    restore_numbers,
    with_json_object,
)
from orgpulse.sources.schemas import SCHEMAS

LOADED = "loaded"

_EVENT_FIELDS = SCHEMAS["product_events"].fieldNames()
_TEXT_FIELDS = ("uuid", "event", "distinct_id", "properties", "team_id")
# Parse every field as a string first, so a type mismatch in one cannot corrupt the others.
_LINE_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in _EVENT_FIELDS)}>"
_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and either a ``delivery`` or, if rejected, its ``line``.

    The status is the first match among ``blank``, ``malformed`` (not a single strict JSON
    object), ``no_uuid``, ``bad_time`` and ``loaded``. ``delivery`` is a raw event as a struct.
    Numbers in string fields are preserved exactly as written.
    """
    fields = col("fields")
    protected_df = lines.withColumn("json", protect_numbers(col("line")))
    parsed_df = with_json_object(
        protected_df, "json", _LINE_SCHEMA, "fields"
    ).withColumns(
        {
            **{name: restore_numbers(fields[name]) for name in _TEXT_FIELDS},
            "timestamp": _parse_utc_timestamp(fields["timestamp"]),
            EXTRACTED_AT: _parse_utc_timestamp(fields[EXTRACTED_AT]),
            "_airbyte_meta": struct(
                _extract_sync_changes(fields["_airbyte_meta"]).alias("changes")
            ),
        }
    )
    has_invalid_timestamp = fields["timestamp"].isNotNull() & col("timestamp").isNull()
    rejection_rules = [
        (~col("line").rlike(r"(?U)\S"), "blank"),
        (fields.isNull(), "malformed"),
        (col("uuid").isNull() | (col("uuid") == ""), "no_uuid"),
        (col(EXTRACTED_AT).isNull() | has_invalid_timestamp, "bad_time"),
    ]
    is_loaded = col("status") == LOADED
    return parsed_df.withColumn("status", first_match(rejection_rules, LOADED)).select(
        "line_id",
        "file_name",
        "status",
        when(is_loaded, struct(*_EVENT_FIELDS)).alias("delivery"),
        when(~is_loaded, col("line")).alias("line"),
    )


def loaded_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines in the raw event schema, plus their source file and line ID."""
    return parsed_df.filter(col("status") == LOADED).select(
        "delivery.*", "file_name", "line_id"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("status") != LOADED).select(
        "file_name", "line_id", "line", col("status").alias("reason")
    )


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset into UTC, or null if it is invalid."""
    local_time = regexp_extract(
        text, rf"\A({_LOCAL_TIME_PATTERN})(?:{_ZONE_OFFSET_PATTERN})\z", 1
    )
    offset = when(text.endswith("Z"), "+00:00").otherwise(
        right(text, lit(len("+00:00")))
    )
    return local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )


def _extract_sync_changes(meta: Column) -> Column:
    """Return the sync's change list as a JSON string, or null if it is missing, null or empty."""
    changes_json = from_json(meta, "changes string")["changes"]
    changes_array = from_json(meta, "changes array<string>")["changes"]
    is_empty_list = (changes_json == "[]") & changes_array.isNotNull()
    # Check the raw line: ``meta`` looks the same for a nested object and a JSON-encoded string.
    is_nested = get_json_object("line", "$._airbyte_meta.changes").isNotNull()
    return when(
        changes_json.isNotNull() & ~is_empty_list & is_nested,
        restore_numbers(changes_json),
    )
