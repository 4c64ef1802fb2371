"""NumPy helpers for the work inside tasks: ragged ranges, hashing and small graphs."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(8)], np.uint64)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive items of the given sizes, the number of its item."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges from each start, with that many numbers in each, one after another."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal neighbours start, followed by where the last one ends."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A new hash for each pair of a hash and a whole number."""
    return mix64(hashes + numbers.astype(np.uint64) * GOLDEN_RATIO_64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of ``data`` on as one number, with zeros past its end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""
    limbs = lengths // 8 + 1
    step = concat_ranges(0, limbs)
    last = np.cumsum(limbs) - 1
    values = sliding_uint64(data)[np.repeat(starts, limbs) + 8 * step]
    values[last] &= _LOW_BYTE_MASKS[lengths & 7]
    sums = np.cumsum(combine_hashes(values, step))[last]
    return combine_hashes(np.diff(sums, prepend=np.uint64(0)), lengths)


def build_spanning_edges(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by the fewest that connect the same nodes: each node to its smallest."""
    nodes, ends = np.unique(np.concatenate([first, second]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (higher := root[root])).any():
            root = higher
        a, b = root[a], root[b]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]
