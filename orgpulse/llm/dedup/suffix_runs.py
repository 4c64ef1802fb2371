"""Front coding and LCP-aware merging of sorted suffix runs.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020). An LCP is
the length of the longest common prefix of a suffix and its predecessor. LCPs are used both to
compress runs for the shuffle and to skip known-equal bytes during the merge.
"""

from dataclasses import dataclass

import numpy as np
import zstandard

from orgpulse.llm.arrays import counts_to_offsets, counts_to_parent_indices

_LCP_TYPE = np.dtype("<u2")
_ID_TYPE = np.dtype("<i8")
_EXHAUSTED = -1


@dataclass(frozen=True)
class SortedRun:
    """Sorted suffixes. Each row is a suffix truncated to a fixed depth, followed by a payload."""

    rows: np.ndarray
    lcps: np.ndarray
    doc_ids: np.ndarray


def front_code(
    rows: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray, depth: int
) -> list[bytes]:
    """Front-code and compress the sorted runs delimited by ``offsets``.

    Each row omits the prefix it shares with the previous row in its run.
    """
    matches_prev = np.zeros((len(rows), depth + 1), bool)
    matches_prev[1:, :depth] = rows[1:, :depth] == rows[:-1, :depth]
    lcps = matches_prev.argmin(axis=1).astype(_LCP_TYPE)
    lcps[offsets[:-1]] = 0
    tails = rows[np.arange(rows.shape[1], dtype=_LCP_TYPE) >= lcps[:, None]]
    split_points = offsets[1:-1]
    runs = zip(
        np.split(lcps, split_points),
        np.split(doc_ids.astype(_ID_TYPE), split_points),
        np.split(tails, counts_to_offsets(rows.shape[1] - lcps)[split_points]),
        strict=True,
    )
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(b"".join(run)) for run in runs if len(run[0])]


def merge_runs(
    encoded_runs: list[bytes], run_sizes: np.ndarray, width: int, depth: int
) -> tuple[SortedRun, np.ndarray]:
    """Merge front-coded runs, also returning each merged row's index in the concatenated input."""
    runs = _decode_runs(encoded_runs, run_sizes, width)
    key_bytes = runs.rows[:, :depth].tobytes()
    suffixes = [
        key_bytes[start : start + depth] for start in range(0, len(key_bytes), depth)
    ]
    order, lcps = loser_tree_merge(suffixes, runs.lcps, run_sizes, depth)
    return SortedRun(runs.rows[order], lcps, runs.doc_ids[order]), order


def loser_tree_merge(
    suffixes: list[bytes], lcps: np.ndarray, run_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated, non-empty sorted runs and return the sort order and LCP array.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. On the
    path from the last output to the root, all of these LCPs are relative to that output, as is the
    LCP of the next suffix in its run. A larger LCP therefore implies a smaller suffix, without
    reading any bytes. Bytes are only compared when the LCPs tie, starting after the common prefix.
    """
    num_leaves = len(run_sizes)
    offsets = counts_to_offsets(run_sizes)
    successor_lcps = np.roll(lcps.astype(np.int64), -1)
    successor_lcps[offsets[1:] - 1] = _EXHAUSTED
    successor_lcps = successor_lcps.tolist()
    parents = ((num_leaves + counts_to_parent_indices(run_sizes)) // 2).tolist()
    # Initialize the tree with sentinels that win every comparison and so are evicted first.
    losers = [0] * num_leaves
    loser_lcps = [depth + 1] * num_leaves

    def replay(node: int, candidate: int, lcp: int) -> tuple[int, int]:
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                candidate, losers[node] = losers[node], candidate
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp and _EXHAUSTED < lcp < depth:
                candidate_suffix = suffixes[candidate]
                loser_suffix = suffixes[losers[node]]
                pos = lcp
                while pos < depth and candidate_suffix[pos] == loser_suffix[pos]:
                    pos += 1
                loser_lcps[node] = pos
                if pos < depth and loser_suffix[pos] < candidate_suffix[pos]:
                    candidate, losers[node] = losers[node], candidate
            node >>= 1
        return candidate, lcp

    for run_start in offsets[:-1].tolist():
        winner, lcp = replay(parents[run_start], run_start, 0)
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(lcp)
        winner, lcp = replay(parents[winner], winner + 1, successor_lcps[winner])
    return np.array(order), np.array(merged_lcps)


def _decode_runs(
    encoded_runs: list[bytes], run_sizes: np.ndarray, width: int
) -> SortedRun:
    """Decompress and concatenate the runs, restoring the prefixes removed by front coding."""
    decompressor = zstandard.ZstdDecompressor()
    fields = []
    for run, size in zip(
        map(decompressor.decompress, encoded_runs), run_sizes.tolist(), strict=True
    ):
        ids_offset = size * _LCP_TYPE.itemsize
        tails_offset = ids_offset + size * _ID_TYPE.itemsize
        fields.append(
            (run[:ids_offset], run[ids_offset:tails_offset], run[tails_offset:])
        )
    buffers = map(b"".join, zip(*fields, strict=True))
    lcps, doc_ids, tails = map(np.frombuffer, buffers, (_LCP_TYPE, _ID_TYPE, np.uint8))
    rows = np.empty((len(lcps), width), np.uint8)
    rows[np.arange(width, dtype=_LCP_TYPE) >= lcps[:, None]] = tails
    rows_to_fill = np.arange(len(rows))
    for column in range(lcps.max()):
        rows_to_fill = rows_to_fill[lcps[rows_to_fill] > column]
        is_range_start = np.diff(rows_to_fill, prepend=-1) > 1
        source_rows = np.maximum.accumulate(
            np.where(is_range_start, rows_to_fill - 1, 0)
        )
        rows[rows_to_fill, column] = rows[source_rows, column]
    return SortedRun(rows, lcps, doc_ids)
