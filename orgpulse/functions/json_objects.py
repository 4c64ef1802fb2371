"""Strict JSON object parsing with Spark's built-in parser.

By default, ``from_json`` accepts single quotes, ignores trailing content and does not distinguish
``7`` from ``"7"``, while ``parse_json`` rejects duplicate keys. These helpers accept a string only
if it is exactly one standard JSON object, and keep the last value of a duplicate key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

from orgpulse.functions.basics import first_match

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Matches a string token, capturing everything after the opening quote. Possessive quantifiers
# prevent backtracking on long inputs.
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
# Captures the text up to the next number outside a string, then that number if it is a valid value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)
_NUMBER_MARKER = "number-7f3c9e1ab54d:"
_TYPES_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_json_object(
    rows: DataFrame, source: str, schema: str, output: str
) -> DataFrame:
    """Parse column ``source`` into ``output``, which is null unless the input is a JSON object.

    ``schema`` is a struct or map of strings; non-string values are returned as JSON text.
    The input is parsed both wrapped in an object and wrapped in a single-element array, since
    no trailing content is valid in both.
    """
    object_json = concat(lit('{"content":'), source, lit("}"))
    array_json = concat(lit("["), source, lit("]"))
    parsed = from_json(
        object_json, f"content {schema}, unreadable string", _STRICT_JSON_OPTIONS
    )
    is_valid = col("_attempt.unreadable").isNull() & (
        json_array_length(array_json) == 1
    )
    return (
        rows.withColumn("_attempt", parsed)
        .withColumn(output, when(is_valid, col("_attempt.content")))
        .drop("_attempt")
    )


def protect_numbers(json_text: Column) -> Column:
    """Wrap each number in a marker-prefixed string so the parser does not normalize 1.50 to 1.5.

    This does not affect whether the JSON is valid.
    """
    return regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value: Column) -> Column:
    """Undo ``protect_numbers`` in a parsed value: a number, or a serialized array or object."""
    unwrapped = regexp_replace(
        value, f'"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), unwrapped).otherwise(value)


def with_json_values(rows: DataFrame, source: str, **json_types: str) -> DataFrame:
    """Extract the given top-level keys of the JSON object in ``source`` as string columns.

    A column is null unless the value has the expected type, ``"string"`` or ``"number"``.
    """
    fields = ", ".join(f"`{_STRING_MARKER}{key}`: string" for key in json_types)

    def extract_value(key: str, json_type: str) -> Column:
        marked_value = col("_object")[_STRING_MARKER + key]
        text = _strip_marker(marked_value) if json_type == "string" else marked_value
        return when(_infer_json_type(marked_value) == json_type, text)

    return (
        _with_marked_object(rows, source, f"struct<{fields}>")
        .withColumns(
            {
                key: extract_value(key, json_type)
                for key, json_type in json_types.items()
            }
        )
        .drop("_object")
    )


def explode_json_keys(rows: DataFrame, source: str) -> DataFrame:
    """Explode ``source`` into one row per top-level ``json_key``, with its ``json_type``.

    An input row with no keys yields one row with a null key and type; ``is_object`` indicates
    whether it was an empty object. ``is_first`` flags exactly one output row per input row.
    """
    members = posexplode_outer(_deduplicate_keys(col("_object"))).alias(
        "_index", "_member"
    )
    key = col("_member.key")
    return (
        _with_marked_object(rows, source, "map<string,string>")
        .withColumn("is_object", col("_object").isNotNull())
        .select(*rows.columns, "is_object", members)
        .select(
            *rows.columns,
            "is_object",
            (key.isNull() | (col("_index") == 0)).alias("is_first"),
            _strip_marker(key).alias("json_key"),
            when(key.isNotNull(), _infer_json_type(col("_member.value"))).alias(
                "json_type"
            ),
        )
    )


def _with_marked_object(rows: DataFrame, source: str, schema: str) -> DataFrame:
    """Parse ``source`` into ``_object``, marking keys and strings to tell them from other types."""
    marked_json = regexp_replace(source, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1')
    parsed = with_json_object(
        rows.withColumn("_marked", marked_json), "_marked", schema, "_object"
    )
    return parsed.drop("_marked")


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _infer_json_type(marked_value: Column) -> Column:
    cases = [
        (marked_value.startswith(char), name)
        for char, name in _TYPES_BY_FIRST_CHARACTER.items()
    ]
    return first_match([(marked_value.isNull(), "null"), *cases], "number")


def _deduplicate_keys(parsed_map: Column) -> Column:
    """Return the entries of a parsed map, keeping the last occurrence of each key."""
    keys = map_keys(parsed_map)
    entries = map_entries(parsed_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
