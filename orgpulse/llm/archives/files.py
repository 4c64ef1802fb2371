"""Read and write WARC files to exchange serialized records with other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

from orgpulse.llm.archives.records import BLANK_LINE
from orgpulse.llm.tasks import SLICE_BYTES, ship_package

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 20_000
) -> None:
    """Write the ``record`` column to gzipped WARC files in a new directory."""
    # The text writer copies bytes unchanged, and its line separator restores the record terminator.
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` from plain or gzipped WARC files at ``path``, failing on corrupt files.

    A task loads one raw file of up to 2 GB into memory and decompresses it incrementally.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            raw_stream = io.BytesIO(content)
            yield from _iter_record_batches(
                gzip.open(raw_stream) if content.startswith(_GZIP_MAGIC) else raw_stream
            )

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "record binary")


def _iter_record_batches(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    while True:
        records = []
        batch_end = stream.tell() + SLICE_BYTES
        while stream.tell() < batch_end and (record := _read_next_record(stream)):
            records.append(record)
        if not records:
            return
        yield pa.record_batch({"record": records})


def _read_next_record(stream: BinaryIO) -> bytes:
    start = stream.tell()
    terminator = BLANK_LINE.encode()
    headers = stream.readline()
    if not headers:
        return b""
    is_record = headers.startswith(b"WARC/")
    while (
        is_record and not headers.endswith(terminator) and (line := stream.readline())
    ):
        headers += line
    length_match = _CONTENT_LENGTH_PATTERN.search(headers)
    body_size = int(length_match[1]) + len(terminator) if length_match else 0
    body = stream.read(body_size)
    if len(body) < body_size or not body.endswith(terminator):
        raise ValueError(f"no whole WARC record starts at byte {start}")
    return headers + body
