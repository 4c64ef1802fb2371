"""Tests for WARC records, the content-addressed archive and WARC files, using synthetic pages."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from orgpulse.llm import definitions, queries
from orgpulse.llm.archives.files import read_warc_files, write_warc_files
from orgpulse.llm.archives.records import (
    build_page_records,
    serialize_record,
    parse_records,
)
from orgpulse.llm.archives.store import ContentArchive
from tests.llm.support import query_duckdb

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5)
WARC_LIKE_TEXT = (
    "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"
)
PAGES = [
    *[
        (5, "http://a.example/", WARC_LIKE_TEXT),
        (-2, "http://b.example/é", WARC_LIKE_TEXT),
        (None, None, WARC_LIKE_TEXT),
    ],
    *[
        (7, "http://c.example/\r\nWARC-Type: x y", None),
        (8, None, ""),
        (9, "", "x" * 3_000_000),
    ],
    *[(10, "http://d.example/", "twice")] * 2,
]


def build_records(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return build_page_records(
        pages.withColumn("payload", lit("clash")), FETCHED_AT, **options
    )


def count_record_bytes(records):
    return Counter(bytes(row.record) for row in records.collect())


def parse_record(record):
    header_block, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header_block.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(headers) == len(lines)
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    return headers, rest[:-4].partition(b"\r\n\r\n")[2]


def make_external_record(content_type, block):
    header = f"WARC/1.0\r\ncontent-type:{content_type}\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_records_are_valid_and_round_trip_byte_for_byte(spark, target):
    records = build_records(spark, PAGES)
    archive = ContentArchive(spark, target)
    archive.add(records)
    assert count_record_bytes(archive.restore()) == count_record_bytes(
        records.select(serialize_record().alias("record"))
    )
    assert spark.read.parquet(f"{target}/payloads").count() == 4
    revisits = {}
    for record, payload in archive.restore().collect():
        headers, body = parse_record(record)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert body == {"response": payload, "revisit": b""}[headers["WARC-Type"]]
        if headers["WARC-Type"] == "revisit":
            revisits[headers["WARC-Record-ID"]] = headers["WARC-Refers-To"]
    expected = {5: -2, "null": -2, 8: 7}
    assert revisits == {
        f"<urn:page:{a}>": f"<urn:page:{b}>" for a, b in expected.items()
    }


def test_payloads_below_revisit_threshold_are_responses(spark):
    records = build_records(spark, PAGES, min_revisit_bytes=1)
    assert records.filter(~col("holds_payload")).count() == 2


def test_hot_payload_is_deduplicated_across_batches(spark, target, no_broadcasts):
    archive = ContentArchive(spark, target)
    for start_id in (0, 1000):
        pages = [(start_id + n, "", "hot" if n else str(start_id)) for n in range(900)]
        archive.add(build_records(spark, pages))
    assert spark.read.parquet(f"{target}/payloads").count() == 3
    restored = Counter(bytes(row.payload) for row in archive.restore().collect())
    assert restored == {b"hot": 1798, b"0": 1, b"1000": 1}


def test_add_is_idempotent_for_repeated_and_overlapping_batches(spark, target):
    records = build_records(spark, PAGES)
    archive = ContentArchive(spark, target)
    for batch in (build_records(spark, PAGES[-1:]), records, records):
        archive.add(batch)
    assert count_record_bytes(archive.restore()) == count_record_bytes(
        records.select(serialize_record().alias("record"))
    )


def test_imported_revisits_resolve_to_late_arriving_originals(
    spark, tmp_path, no_broadcasts
):
    records = build_records(spark, PAGES[:3])
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for has_payload, expected in (
        (False, [b""] * 2),
        (True, [WARC_LIKE_TEXT.encode()] * 3),
    ):
        batch = records.filter(col("holds_payload") == has_payload).select(
            serialize_record().alias("record")
        )
        write_warc_files(batch, str(tmp_path / f"files-{has_payload}"))
        archive.add(
            parse_records(
                read_warc_files(spark, str(tmp_path / f"files-{has_payload}"))
            )
        )
        assert [row.payload for row in archive.restore().collect()] == expected
    assert count_record_bytes(archive.restore()) == count_record_bytes(
        records.select(serialize_record().alias("record"))
    )


def test_revisit_with_ambiguous_digest_is_not_resolved(spark, target):
    # The digest is deliberately fake, so that two different payloads declare the same one.
    def make_record(warc_type, block):
        return make_external_record(
            f"a/b\r\nWARC-Type: {warc_type}\r\nWARC-Payload-Digest: sha1:A", block
        )

    blocks = {
        make_record("resource", b"one"): b"one",
        make_record("resource", b"two"): b"two",
    }
    blocks[make_record("revisit", b"")] = b""
    archive = ContentArchive(spark, target)
    archive.add(
        parse_records(
            spark.createDataFrame([(record,) for record in blocks], "record binary")
        )
    )
    assert dict(archive.restore().collect()) == blocks


def test_payload_digest_mismatch_raises(spark, tmp_path):
    # The payload is deliberately corrupted for the test.
    corrupted = build_records(spark, [(1, "", "true")]).withColumn(
        "payload", lit(b"false")
    )
    with pytest.raises(PySparkException, match="no payload matches"):
        ContentArchive(spark, str(tmp_path / "new")).add(corrupted)
    for table in ("heads", "payloads"):
        corrupted.write.parquet(str(tmp_path / "damaged" / table))
    with pytest.raises(PySparkException, match="no payload matches"):
        ContentArchive(spark, str(tmp_path / "damaged")).restore().collect()


def test_external_warc_files_round_trip_unchanged(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\n\xff"
    originals = [
        make_external_record(
            "application/http", b"HTTP/1.0 200 \xe9\r\nX:  y\r\n\r\n" + binary
        ),
        make_external_record("image/png", binary),
        make_external_record("application/http", b"HTTP/1.0 200 cut off"),
        make_external_record("text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(originals))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.add(parse_records(read_warc_files(spark, str(tmp_path / "in"))))
    write_warc_files(archive.restore(), str(tmp_path / "out"))
    assert count_record_bytes(read_warc_files(spark, str(tmp_path / "out"))) == Counter(
        originals * 2
    )
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == 2


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("text/plain", b"some text")[:-6]
    )
    with pytest.raises(PySparkException, match="no whole WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, target):
    ContentArchive(spark, target).add(build_records(spark, []))
    assert ContentArchive(spark, target).restore().isEmpty()


def test_archived_pages_query_matches_duckdb(spark, sample_sources, tmp_path):
    edge_cases = [
        dict(zip(("page_id", "url", "html"), page, strict=True)) for page in PAGES
    ]
    pq.write_table(pa.Table.from_pylist(edge_cases), tmp_path / "pages.parquet")
    for source_dir in (sample_sources, str(tmp_path)):
        expected = query_duckdb(source_dir, "pages", definitions.ARCHIVED_PAGES_SQL)
        assert Counter(queries.archived_pages(spark, source_dir).collect()) == Counter(
            expected
        )
