"""Naive Bayes language identification using hashed character trigrams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    trim,
    when,
    xxhash64,
)

from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.tasks import ship_package, slice_batch, sanitize_text

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Smoothing weight: the expected fraction of trigrams that are noise, such as names and codes.
_NOISE = 0.02
# Each letter appears in three trigrams, which naive Bayes would count as independent evidence.
_OVERLAP = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def primary_language(tag: Column) -> Column:
    """Extract the primary language from a tag such as ``en-GB``, or null if there is none."""
    language = regexp_extract(lower(trim(tag)), r"^([a-z]{2,3})(?![a-z])", 1)
    return when(~language.isin("", "und"), language)


@dataclass(frozen=True)
class TrigramModel:
    """Per-language trigram log-likelihood ratios against a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, docs_per_language: int = 5000, max_languages: int = 128
    ) -> "TrigramModel":
        """Train on the ``lang`` and full ``text`` of a stratified sample of the labelled rows.

        Samples about ``docs_per_language`` rows, by ``doc_id`` hash, from each of the
        ``max_languages`` most frequent languages. The model uses 0.5 MB per language.
        """
        language = primary_language(col("lang")).alias("language")
        labelled = docs.select(language, "doc_id", "text").filter(
            col("language").isNotNull()
        )
        language_counts = (
            labelled.groupBy("language").count().orderBy(desc("count"), "language")
        )
        doc_counts = dict(sorted(language_counts.take(max_languages)))
        counts = np.zeros((len(doc_counts), _NUM_BUCKETS))
        if doc_counts:
            lang_id = array_position(lit(list(doc_counts)), col("language")) - 1
            doc_count = get(lit(list(doc_counts.values())), lang_id.cast("int"))
            sample = labelled.filter(
                pmod(xxhash64("doc_id"), doc_count) < docs_per_language
            )
            cells = _count_trigrams(
                sample.select(lang_id, sanitize_text()), len(doc_counts)
            ).toArrow()
            counts.ravel()[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ratios = (1 - _NOISE) * frequencies * _NUM_BUCKETS + _NOISE
        return cls(tuple(doc_counts), np.log(ratios).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per language, relative to random text."""
        buckets, counts = _hash_trigrams(texts)
        starts = counts_to_offsets(counts)[:-1][counts > 0]
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_id, ratios in enumerate(self.log_ratios):
            scores[counts > 0, lang_id] = np.add.reduceat(ratios.take(buckets), starts)
        return scores / _OVERLAP


def _count_trigrams(labelled_texts: DataFrame, num_languages: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_languages * _NUM_BUCKETS, np.int64)
        for lang_ids, texts in (
            chunk.columns for batch in batches for chunk in slice_batch(batch)
        ):
            buckets, counts = _hash_trigrams(texts)
            np.add.at(
                totals,
                buckets + np.repeat(lang_ids.to_numpy() * _NUM_BUCKETS, counts),
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    ship_package(labelled_texts.sparkSession)
    subtotals = labelled_texts.toDF("number", "text").mapInArrow(
        count, "cell long, count long"
    )
    return subtotals.groupBy("cell").agg(F.sum("count").alias("count"))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text letter counts."""
    strings = texts.to_pylist()
    joined = " ".join(["", *strings, ""])
    letters = _build_lowercase_table()[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    bigram_hashes = letters[:-2] * _HASH_MULTIPLIER + letters[1:-1]
    hashes = (bigram_hashes * _HASH_MULTIPLIER + letters[2:]) * _HASH_MULTIPLIER
    is_letter = letters[1:] != 0
    starts = counts_to_offsets([len(text) + 1 for text in strings])[:-1]
    buckets = (hashes[is_letter[:-1]] >> (32 - _BUCKET_BITS)).astype(np.intp)
    return buckets, np.add.reduceat(is_letter, starts, dtype=np.int32)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )
