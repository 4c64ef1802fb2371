"""A content-addressed archive that deduplicates payloads by digest and stores headers separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, raise_error, when

from orgpulse.llm.archives.records import (
    content_key,
    extract_header_value,
    serialize_record,
    extract_warc_headers,
)
from orgpulse.operators.skew import join_broadcast_or_salted, prefilter_by_keys
from orgpulse.sinks.files import Folder
from orgpulse.sinks.scratch import freeing_shuffles, materialize, scratch_scope

_SCHEMAS = {
    "payloads": "content_key binary, payload binary",
    "heads": "content_key binary, head binary, holds_payload boolean",
}


@dataclass(frozen=True)
class ContentArchive:
    """An archive of two Parquet tables under ``folder``, which must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def add(self, records: DataFrame) -> None:
        """Append parsed records, skipping those that are already stored.

        Each new payload is verified against its key. Payloads are written before headers, so an
        interrupted run never leaves a record without its payload. Retries are idempotent: the number
        of stored copies of a record is its highest count in any single call. Concurrent writers are
        not supported.
        """
        payloads = records.filter("holds_payload").select("content_key", "payload")
        new_payloads = payloads.dropDuplicates(["content_key"]).join(
            self._read("payloads").select("content_key"), "content_key", "anti"
        )
        self._append(
            "payloads", new_payloads.withColumn("payload", _verified_payload())
        )
        with scratch_scope():
            heads = records.select("content_key", "head", "holds_payload")
            if self._has("heads"):
                heads = materialize(heads)
                heads = heads.exceptAll(
                    prefilter_by_keys(self._read("heads"), heads, ["head"])
                )
            self._append("heads", heads)

    def restore(self) -> DataFrame:
        """Restore every ``record`` byte for byte, with the ``payload`` it contains or references.

        Reading fails if a payload is missing or no longer matches its digest. A revisit from a WARC
        file has an empty payload unless exactly one archived payload matches its digest header.
        """
        heads = _resolve_revisits(self._read("heads"))
        payloads = self._read("payloads")
        joined = join_broadcast_or_salted(
            heads, payloads, ["content_key"], ["head"], "left"
        )
        verified = joined.withColumn("payload", _verified_payload())
        return verified.select(serialize_record().alias("record"), "payload")

    def _has(self, table: str) -> bool:
        return Folder(self.spark, self.folder).has(table)

    def _read(self, table: str) -> DataFrame:
        if not self._has(table):
            return self.spark.createDataFrame([], _SCHEMAS[table]).limit(0)
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.folder}/{table}")

    def _append(self, table: str, df: DataFrame) -> None:
        with freeing_shuffles(self.spark):
            df.write.parquet(
                f"{self.folder}/{table}", mode="append", compression="zstd"
            )


def _resolve_revisits(heads: DataFrame) -> DataFrame:
    """Resolve revisit records added without a payload to the content key of their original.

    This happens at read time, since the original may be added after its revisits.
    """
    warc_headers = extract_warc_headers("head")
    is_revisit = lower(extract_header_value(warc_headers, "WARC-Type")).eqNullSafe(
        "revisit"
    )
    has_empty_payload = col("holds_payload") & (
        col("content_key") == content_key(lit(b""))
    )
    heads_with_digest = heads.withColumn(
        "digest", lower(extract_header_value(warc_headers, "WARC-Payload-Digest"))
    )
    revisits = heads_with_digest.filter(has_empty_payload & is_revisit)
    if revisits.isEmpty():
        return heads
    originals = materialize(
        prefilter_by_keys(heads_with_digest.filter(~is_revisit), revisits, ["digest"])
        .groupBy("digest")
        .agg(
            F.min("content_key").alias("original"), F.max("content_key").alias("rival")
        )
        .filter(col("original") == col("rival"))
        .drop("rival")
    )
    resolved = join_broadcast_or_salted(
        revisits, originals, ["digest"], ["head"], "left"
    ).select(
        coalesce("original", "content_key").alias("content_key"),
        "head",
        lit(False).alias("holds_payload"),
    )
    return heads.filter(~(has_empty_payload & is_revisit)).unionByName(resolved)


def _verified_payload() -> Column:
    error_message = concat(lit("no payload matches the digest "), F.hex("content_key"))
    digest_matches = content_key("payload") == col("content_key")
    return when(digest_matches, col("payload")).otherwise(raise_error(error_message))
