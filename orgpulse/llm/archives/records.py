"""Build and parse WARC 1.1 records as DataFrame rows using column expressions.

A parsed record has four columns: ``head``, the exact bytes of its WARC and HTTP headers; the
``payload`` it contains or references; ``content_key``, the payload's SHA-256; and
``holds_payload``, which is false for a revisit record, since it is serialized with headers only.
"""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from orgpulse.functions.basics import ColumnOrName, column
from orgpulse.llm.tasks import sanitize_text
from orgpulse.operators.skew import join_broadcast_or_salted
from orgpulse.sinks.scratch import materialize

# The header and record terminator and the revisit profile URI, as defined by the WARC standard.
BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID_FORMAT = "<urn:page:%s>"


def content_key(payload: ColumnOrName) -> Column:
    """Hash the payload with SHA-256, as the usual WARC digest, SHA-1, is not collision resistant."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: ColumnOrName) -> Column:
    """Return the Base32-encoded SHA-1 payload digest used in WARC headers and crawl indexes."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    base32hex_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return translate(
        array_join(digits, ""), base32hex_alphabet, string.ascii_uppercase + "234567"
    )


def serialize_record() -> Column:
    """Serialize the columns of a parsed record to WARC bytes."""
    body = when(col("holds_payload"), col("payload")).otherwise(b"")
    return concat("head", body, lit(BLANK_LINE.encode()))


def extract_warc_headers(record: ColumnOrName) -> Column:
    """Return a record's WARC headers as a string."""
    return substring_index(column(record).cast("string"), BLANK_LINE, 1)


def extract_header_value(headers: ColumnOrName, name: str) -> Column:
    """Return the value of a header, or null if it is missing."""
    return get(regexp_extract_all(headers, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0)


def extract_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, _RECORD_ID_FORMAT % r"(-?\d+)", 1).try_cast("long")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each serialized ``record``. A non-HTTP content block is treated entirely as payload."""
    content_type = lower(
        extract_header_value(extract_warc_headers("record"), "Content-Type")
    )
    num_header_sections = when(
        content_type.startswith("application/http"), 2
    ).otherwise(1)
    body_end = length("record") - len(BLANK_LINE)
    headers = call_function(
        "substring_index",
        col("record").cast("string"),
        lit(BLANK_LINE),
        num_header_sections,
    )
    header_length = least(octet_length(headers) + len(BLANK_LINE), body_end)
    return (
        records.select("record", header_length.alias("cut"))
        .select(
            substring("record", 1, col("cut")).alias("head"),
            substring("record", col("cut") + 1, body_end - col("cut")).alias("payload"),
        )
        .withColumns(
            {"content_key": content_key("payload"), "holds_payload": lit(True)}
        )
    )


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one parsed record for each row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes a
    response record and the rest become revisit records that reference it. Null html becomes an
    empty payload, and a null url becomes ``about:blank``. Duplicate rows produce duplicate records,
    and a page with a null id is never the target of a revisit. Other columns are ignored, and empty
    input produces no records.
    """
    page_payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content_key", content_key("payload"))
    duplicate_keys = materialize(
        page_payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": format_string(_RECORD_ID_FORMAT, "page_id"),
            "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _sanitize_url(coalesce("url", lit("about:blank"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, format_string(_RECORD_ID_FORMAT, "first_id")
            ),
            "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1("payload")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_headers)
            + when(is_revisit, 0).otherwise(length("payload")),
        },
    )
    return join_broadcast_or_salted(
        page_payloads, duplicate_keys, ["content_key"], ["page_id"], "left"
    ).select(
        concat(warc_headers, http_headers).cast("binary").alias("head"),
        "payload",
        "content_key",
        (~is_revisit).alias("holds_payload"),
    )


def _format_headers(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header section, omitting fields with null values."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def _sanitize_url(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
