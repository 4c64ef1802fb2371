"""Tokenize a batch of texts into word spans and hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from orgpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from orgpulse.llm.tasks import flatten_bytes


@dataclass(frozen=True)
class Words:
    """Word spans delimited by spaces and ASCII control characters, including line breaks."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets, ord(" "))
        in_word = data > ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        word_counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        return cls(data, starts, ends, word_counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def phrases(self, n: int) -> np.ndarray:
        """Hash the ``n``-gram starting at each word, truncated at the end of its text."""
        positions = (
            np.arange(len(self.hashes)) + counts_to_parent_indices(self.per_text) * n
        )
        padded_hashes = np.zeros(
            len(self.hashes) + (len(self.per_text) + 1) * n, np.uint64
        )
        padded_hashes[positions] = self.hashes
        ngram_hashes = np.zeros(len(padded_hashes) - n, np.uint64)
        for offset in range(n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded_hashes[offset : offset - n]
        return mix64(ngram_hashes[positions])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``n``-word shingles and the shingle count for each text.

        A text with fewer than ``n`` words, including an empty text, produces a single shingle.
        """
        counts = np.maximum(self.per_text - n + 1, 1)
        ngram_hashes = np.append(self.phrases(n), np.uint64(0))
        start_indices = np.where(
            self.per_text > 0, counts_to_offsets(self.per_text)[:-1], len(self.hashes)
        )
        return ngram_hashes[concat_ranges(start_indices, counts)], counts
