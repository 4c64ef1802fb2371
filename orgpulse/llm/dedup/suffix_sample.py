"""Suffix sampling that selects which suffixes to sort without missing any duplicate window.

A window is any ``length`` consecutive bytes of a text. Each window selects one of its first
``reach + 1`` positions as its anchor, based only on its content, so identical windows select the
same one. Adjacent windows usually share an anchor, and about one position in fifteen is sampled
(mod-sampling; Groot Koerkamp and Pibiri, 2024).

An anchor's context is the suffix starting at the anchor, truncated to ``length``, followed by the
``reach`` bytes that precede it. Two windows are equal if and only if their anchors' suffixes share
a long enough prefix and enough of the preceding bytes match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from orgpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from orgpulse.llm.dedup.suffix_runs import SortedRun

# Anchor states by corpus frequency: the bytes occur once, more than once, or very often.
UNIQUE, SHARED, HOT = range(3)

# Separator between texts. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

# Size of the merge group id prefix, stored big-endian so that rows sort by group.
GROUP_BYTES = 4

_SEED_BYTES = 8
_STRIDE = 1 << 16


@dataclass(frozen=True)
class Windows:
    length: int

    def __post_init__(self):
        if not 2 * _SEED_BYTES <= self.length < _STRIDE // 2:
            raise ValueError(
                f"a repeat must be {2 * _SEED_BYTES} to {_STRIDE // 2 - 1} bytes long"
            )

    @property
    def reach(self) -> int:
        return (self.length - _SEED_BYTES) // 2

    @property
    def width(self) -> int:
        return self.length + self.reach

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, covered by every window that can select it."""
        return self.length - self.reach

    def picks(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor: its minimum-hash seed position, wrapped into ``reach``."""
        num_seeds = self.length - _SEED_BYTES + 1
        num_windows = len(data) - self.length + 1
        hashes = sliding_uint64(data) * GOLDEN_RATIO_64
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, num_seeds - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        positions = minimizers[:num_windows].astype(np.uint32)
        exceeds_reach = positions - np.arange(num_windows, dtype=np.uint32) > self.reach
        return positions - exceeds_reach * np.uint32(self.reach + 1)

    def repeated_extents(self, merged: SortedRun) -> np.ndarray:
        """Return the number of bytes before and after each anchor covered by duplicate windows.

        A window is a duplicate if it also occurs in an earlier document. Windows that start
        ``shift`` bytes before their anchors are equal when their rows are in the same LCP interval
        and match on those preceding bytes.
        """
        rows, num_rows = merged.rows, len(merged.rows)
        extents = np.zeros((num_rows, 2), np.uint16)
        prefix_ids = np.zeros(num_rows, np.int64)
        for shift in range(self.reach + 1):
            first_bytes = rows[:, -shift]
            last_bytes = rows[:, self.length - shift - 1]
            prefix_ids = pd.factorize(prefix_ids * 256 + first_bytes)[0]
            interval_ids = np.cumsum(merged.lcps < self.length - shift)
            window_ids, unique_windows = pd.factorize(
                interval_ids * num_rows + prefix_ids
            )
            min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, merged.doc_ids)
            in_text = (first_bytes != PAD_BYTE) & (last_bytes != PAD_BYTE)
            is_duplicate = in_text & (merged.doc_ids > min_doc_ids[window_ids])
            extents[is_duplicate, 0] = shift
            extents[is_duplicate & (extents[:, 1] == 0), 1] = self.length - shift
        return extents

    def whole_extents(self, contexts: np.ndarray) -> np.ndarray:
        """Return the maximum window extent before and after each anchor, or 0 if no window fits."""
        after, before = np.hsplit(contexts != PAD_BYTE, [self.length])
        extents = np.column_stack([before.sum(axis=1), after.sum(axis=1)])
        return extents * (extents.sum(axis=1, keepdims=True) >= self.length)


class Block:
    """A batch of document texts concatenated into one buffer, with padding around each."""

    def __init__(self, texts: list[bytes], doc_ids: np.ndarray, windows: Windows):
        self.windows, self.doc_ids = windows, doc_ids
        self.data = np.frombuffer(
            bytes([PAD_BYTE] * windows.length).join([b"", *texts, b""]), np.uint8
        )
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.starts = counts_to_offsets(self.sizes + windows.length) + windows.length

    @cached_property
    def anchors(self) -> np.ndarray:
        length = self.windows.length
        is_anchor = np.zeros(len(self.data), bool)
        for start in range(0, len(self.data) - length + 1, _STRIDE):
            chunk = self.data[start : start + _STRIDE + length - 1]
            in_one_text = (chunk[: 1 - length] != PAD_BYTE) & (
                chunk[length - 1 :] != PAD_BYTE
            )
            is_anchor[start:][self.windows.picks(chunk)[in_one_text]] = True
        return np.flatnonzero(is_anchor)

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each anchor's core bytes."""
        cores = sliding_window_view(self.data, self.windows.core)
        chunks = np.array_split(self.anchors, 1 + len(self.anchors) // _STRIDE)
        return np.concatenate([hash_rows(cores[chunk]) for chunk in chunks])

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        context_bytes = sliding_window_view(self.data, self.windows.width)[
            positions - self.windows.reach
        ]
        return np.roll(context_bytes, -self.windows.reach, axis=1)

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.starts, positions, "right") - 1]


class SortedSuffixSample:
    """A block's distinct contexts that may have duplicates, sorted into one run per merge group.

    Contexts are partitioned by the hash of their core. A hot core would skew its group, so its
    contexts are split into individual windows, which are partitioned by the hash of the full window.
    """

    def __init__(self, block: Block, states: np.ndarray, num_groups: int):
        """``states`` has one entry per distinct fingerprint in the block, in fingerprint order."""
        self._windows = windows = block.windows
        states = states[np.unique(block.fingerprints(), return_inverse=True)[1]]
        self._places = block.anchors[states != UNIQUE]
        states = states[states != UNIQUE]
        self._doc_ids = block.doc_ids_at(self._places)
        self._contexts, self._context_of = _sort_distinct(block.contexts, self._places)
        self._first_docs = _min_per_group(self._context_of, self._doc_ids)
        is_hot = _min_per_group(self._context_of, states) == HOT

        part_counts = np.where(is_hot, windows.reach + 1, 1)
        self._part_context = counts_to_parent_indices(part_counts)
        self._part_back = concat_ranges(0, part_counts)
        part_positions = _min_per_group(self._context_of, self._places)[
            self._part_context
        ]

        def build_grouped_rows(part_indices: np.ndarray) -> np.ndarray:
            rows = block.contexts(
                part_positions[part_indices] - self._part_back[part_indices]
            )
            is_hot_window = is_hot[self._part_context[part_indices]]
            rows[is_hot_window, windows.length :] = PAD_BYTE
            hashes = hash_rows(rows[:, : windows.core])
            hashes[is_hot_window] = hash_rows(rows[is_hot_window, : windows.length])
            return np.hstack(
                [
                    hash_to_group(hashes, num_groups)
                    .astype(">u4")[:, None]
                    .view(np.uint8),
                    rows,
                ]
            )

        self.grouped_rows, self._row_of = _sort_distinct(
            build_grouped_rows, np.arange(len(part_positions))
        )
        self.rows = self.grouped_rows[:, GROUP_BYTES:]
        self.doc_ids = _min_per_group(
            self._row_of, self._first_docs[self._part_context]
        )

    def repeated_spans(self, extents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the merged rows' extents to start and end block offsets of all duplicate spans."""
        before, after = extents[self._row_of].astype(np.int64).T
        # Windows from hot contexts can be identical within the block; those were sent only once.
        is_full_window = (self.rows[:, : self._windows.length] != PAD_BYTE).all(axis=1)[
            self._row_of
        ]
        in_earlier_doc = (
            self._first_docs[self._part_context] > self.doc_ids[self._row_of]
        )
        after[is_full_window & in_earlier_doc] = self._windows.length
        has_match = after > 0
        match_extents = np.zeros((len(self._contexts), 2), np.int64)
        np.maximum.at(
            match_extents[:, 0],
            self._part_context[has_match],
            (before + self._part_back)[has_match],
        )
        np.maximum.at(
            match_extents[:, 1],
            self._part_context[has_match],
            (after - self._part_back)[has_match],
        )
        # A context that also occurs in an earlier document of the same block is a full duplicate.
        full_extents = self._windows.whole_extents(self._contexts)
        is_duplicate = self._doc_ids > self._first_docs[self._context_of]
        spans = np.where(
            is_duplicate[:, None],
            full_extents[self._context_of],
            match_extents[self._context_of],
        )
        has_match = spans[:, 1] > 0
        return (
            self._places[has_match] - spans[has_match, 0],
            self._places[has_match] + spans[has_match, 1],
        )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    limbs = np.zeros((len(rows), rows.shape[1] // 8 + 1), "<u8")
    limbs.view(np.uint8)[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for limb in limbs.T:
        hashes = mix64(hashes + limb)
    return hashes


def hash_to_group(hashes: np.ndarray, num_groups: int) -> np.ndarray:
    """Map each hash to a group id using its upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_groups) >> 32).astype(np.int64)


def _sort_distinct(
    get_rows: Callable[[np.ndarray], np.ndarray], positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows at ``positions`` and the inverse indices.

    Rows are deduplicated in chunks to limit memory, since periodic text has an anchor per period.
    """
    chunks = np.array_split(positions, 1 + len(positions) // (4 * _STRIDE))
    chunk_rows, chunk_inverses = zip(
        *(_distinct_rows(get_rows(chunk)) for chunk in chunks), strict=True
    )
    if len(chunks) == 1:
        return chunk_rows[0], chunk_inverses[0]
    distinct, inverse = _distinct_rows(np.concatenate(chunk_rows))
    chunk_offsets = np.repeat(
        counts_to_offsets([len(chunk) for chunk in chunk_rows])[:-1],
        [len(inv) for inv in chunk_inverses],
    )
    return distinct, inverse[chunk_offsets + np.concatenate(chunk_inverses)]


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = rows.shape[1]
    distinct, inverse = np.unique(rows.view(f"S{width}").ravel(), return_inverse=True)
    return distinct.view(np.uint8).reshape(-1, width), inverse


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values.astype(np.int64))
    return min_values
