"""Queries that run each operator on a full source table with its production settings.

Large outputs, such as token ids and texts, are reported as digests.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from orgpulse.llm.archives import records
from orgpulse.llm.archives.store import ContentArchive
from orgpulse.llm.dedup.near_duplicates import find_duplicate_clusters
from orgpulse.llm.dedup.repeats import remove_duplicate_substrings
from orgpulse.llm.filters.language import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from orgpulse.llm.filters.quality import NeighbourVote, score_quality
from orgpulse.llm.filters.trigrams import TrigramModel
from orgpulse.llm.tokens.counting import count_tokens
from orgpulse.llm.tokens.encoding import ID_BYTES, decode, encode
from orgpulse.llm.tokens.packing import split_into_pieces, pack_pieces
from orgpulse.llm.tokens.vocabulary import Vocabulary
from orgpulse.llm.vectors.near_duplicates import find_duplicate_vectors
from orgpulse.llm.vectors.top_k import quantize, find_top_k_by_inner_product
from orgpulse.sinks.scratch import temporary_folder

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 2048, 1
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def load_vocabulary(filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours of every twentieth embedding by quantized inner product."""
    vectors = quantize(read_table(spark, source_dir, "embeddings"), scale=64)
    return find_top_k_by_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    docs = read_table(spark, source_dir, "documents")
    encoded = encode(docs, load_vocabulary(BYTE_LEVEL, tokenizer_dir))
    pieces = split_into_pieces(encoded, SEQUENCE_TOKENS, END_ID).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession,
    source_dir: str,
    archive_dir: str | None = None,
    fetched_at: datetime = datetime(2025, 6, 30),
) -> DataFrame:
    """Archive each page as a WARC record, then restore and summarise all records in the archive."""
    archive = ContentArchive(spark, archive_dir or temporary_folder(spark).path)
    archive.add(
        records.build_page_records(read_table(spark, source_dir, "pages"), fetched_at)
    )
    restored = archive.restore().withColumn(
        "headers", records.extract_warc_headers("record")
    )
    return restored.select(
        records.extract_page_id(
            records.extract_header_value("headers", "WARC-Record-ID")
        ).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        records.base32_sha1("payload").alias("payload_digest"),
        records.extract_header_value("headers", "WARC-Type").alias("record_type"),
        records.extract_page_id(
            records.extract_header_value("headers", "WARC-Refers-To")
        ).alias("refers_to"),
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained only on documents that are not ``held_out``, never on pages.
    """
    docs, pages = (
        read_table(spark, source_dir, name) for name in ("documents", "pages")
    )
    model = TrigramModel.fit(docs.filter(~is_held_out()))
    signals = extract_document_signals(docs).unionByName(
        extract_page_signals(pages), allowMissingColumns=True
    )
    predictions = identify_languages(signals, model, ids=["doc_id", "page_id"])
    return predictions.withColumn("held_out", coalesce(is_held_out(), lit(True)))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels outside the holdout set."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    model = NeighbourVote.fit(docs, labels.filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's word-level token ids and of the decoded text."""
    vocabulary = load_vocabulary(WORD_LEVEL, tokenizer_dir)
    token_count = (length("ids") / ID_BYTES).cast("long")
    digests = {"n_tokens": token_count, "ids_sha256": sha2("ids", 256)}
    encoded = encode(
        read_table(spark, source_dir, "documents"), vocabulary
    ).withColumns(digests)
    decoded = decode(encoded, vocabulary, keep=["doc_id", *digests])
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and byte-level tokens per document, and flag documents over ``limit`` tokens."""
    docs = read_table(spark, source_dir, "documents")
    counts = count_tokens(docs, load_vocabulary(BYTE_LEVEL, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_duplicate_clusters(read_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(
    spark: SparkSession, source_dir: str, least_cosine: float = 0.93
) -> DataFrame:
    """Find each embedding's near-duplicate edges within its label, and its connected component."""
    return find_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), least_cosine
    )


def repeated_passages(
    spark: SparkSession, source_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, source_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = (
    nearest_embeddings,
    packed_pieces,
    archived_pages,
    languages,
    quality_scores,
    near_duplicate_documents,
    token_round_trip,
    token_counts,
    near_duplicate_embeddings,
    repeated_passages,
)
