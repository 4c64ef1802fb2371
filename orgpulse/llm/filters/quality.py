"""Document quality scoring with k-nearest neighbours in a latent semantic (LSA) space.

Each text is represented as a bag of hashed terms. Every word contributes three: its lowercase
form, a shape bigram (the character classes in it and in the previous word), and whether it repeats
the previous word or an earlier phrase. The term vectors of the labelled documents are IDF-weighted
and reduced with truncated SVD. The resulting vectors are broadcast and every document is compared
against all of them, so scoring takes a single pass with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from orgpulse.llm.arrays import (
    mix64,
    combine_hashes,
    counts_to_offsets,
    counts_to_parent_indices,
)
from orgpulse.llm.tasks import Columns, list_array, map_values, sanitize_text
from orgpulse.llm.words import Words
from orgpulse.operators.keys import first_per_key

# Number of hash buckets for words. Shape bigrams get a separate set of the same size.
_NUM_BUCKETS = 512
_NUM_REPETITION_FEATURES = 4
_NUM_TERMS = 2 * _NUM_BUCKETS + _NUM_REPETITION_FEATURES
_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-12

# Character classes that define a word's shape. All other punctuation forms one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
)


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN model holding the term-to-latent projection and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 32,
        neighbours: int = 15,
    ) -> "NeighbourVote":
        """Fit on up to ``max_examples`` documents with a ``quality`` label, sampled by id hash.

        ``max_examples`` and ``dimensions`` also bound the broadcast size. Labels other than 0 and 1
        are ignored, and multiple labels for a document are averaged. If an id has multiple texts,
        the one whose terms sort first is used, so the result does not depend on row order.
        """
        valid_labels_df = labels.where(col("quality").isin(0, 1)).join(
            docs, "doc_id", "semi"
        )
        sampled_labels_df = (
            valid_labels_df.groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        training_df = docs.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        schema = "terms array<short>, counts array<int>"
        features_df = map_values(
            training_df,
            sanitize_text(),
            _count_terms_sparse,
            schema,
            ["doc_id", "label"],
            1024,
        )
        deduped_df = first_per_key(
            features_df, ["doc_id"], [col("terms"), col("counts")]
        )
        examples = deduped_df.toArrow().sort_by("doc_id")

        terms, counts = (
            pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "counts")
        )
        idf = 1 + np.log(
            (1 + len(examples)) / (1 + np.bincount(terms, minlength=_NUM_TERMS))
        )
        tfidf = np.zeros((len(examples), _NUM_TERMS))
        row_indices = counts_to_parent_indices(
            pc.list_value_length(examples["terms"]).to_numpy()
        )
        tfidf[row_indices, terms] = np.sqrt(counts) * idf[terms]
        tfidf = _normalize_rows(tfidf)
        components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
        labels = examples["label"].to_numpy()
        return cls(
            idf[:, None] * components,
            _normalize_rows(tfidf @ components),
            labels,
            neighbours,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.zeros(len(texts))
        similarities = (
            _normalize_rows(np.sqrt(count_terms(texts)) @ self.projection)
            @ self.vectors.T
        )
        kth = -min(self.neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_indices, example_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[text_indices, example_indices]
        votes = np.bincount(
            text_indices, weights * self.labels[example_indices], len(texts)
        )
        return np.round(
            votes
            / np.maximum(
                np.bincount(text_indices, weights, len(texts)), _TIE_TOLERANCE
            ),
            9,
        )


def score_quality(
    docs: DataFrame, model: NeighbourVote, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``score`` in [0, 1] based only on the row's full ``text``.

    Examples tied with the k-th neighbour are included in the vote. The score is 0 if the text is
    null, empty, blank or not similar to any example, or if the model has no examples. Identical
    texts get identical scores, and any existing ``score`` column is replaced. Empty input produces
    an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return [broadcast_model.value.scores(texts)]

    return map_values(
        docs, sanitize_text(), score_batch, "score double", keep, _BLOCK_ROWS
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    cased_words = Words.of(texts)
    words = Words.of(pc.utf8_lower(texts))
    text_indices = counts_to_parent_indices(words.per_text)
    has_prev_word = np.diff(text_indices, prepend=-1) == 0
    is_repeated_word = has_prev_word & (words.hashes == np.roll(words.hashes, 1))
    is_repeated_trigram = (
        pd.Series(combine_hashes(words.phrases(3), text_indices))
        .duplicated()
        .to_numpy()
    )
    char_class_bits = _build_char_class_bits().take(cased_words.data)
    shapes = np.bitwise_or.reduceat(char_class_bits, cased_words.starts).astype(
        np.int64
    )
    shape_bigrams = mix64(
        (np.roll(shapes, 1) * has_prev_word << 8 | shapes).view(np.uint64)
    )

    def count_by_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = text_indices * num_buckets + (
            hashes.view(np.int64) & (num_buckets - 1)
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    repetition_counts = count_by_bucket(
        2 * is_repeated_word + is_repeated_trigram, _NUM_REPETITION_FEATURES
    )
    return np.hstack(
        [
            count_by_bucket(words.hashes, _NUM_BUCKETS),
            count_by_bucket(shape_bigrams, _NUM_BUCKETS),
            repetition_counts,
        ]
    )


def _build_char_class_bits() -> np.ndarray:
    bits = np.zeros(256, np.uint8)
    for bit, char_class in enumerate([string.punctuation, *_CHAR_CLASSES]):
        bits[list(char_class.encode())] = 1 << bit
    return bits


def _count_terms_sparse(texts: pa.Array) -> Columns:
    counts = count_terms(texts)
    is_nonzero = counts > 0
    offsets = counts_to_offsets(np.count_nonzero(counts, axis=1))
    terms = np.nonzero(is_nonzero)[1].astype(np.int16)
    return list_array(terms, offsets), list_array(
        counts[is_nonzero].astype(np.int32), offsets
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("nd,nd->n", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
