"""BPE merging using a segment tree over the ranks of adjacent symbol pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair that starts at symbol ``i``,
and each internal node stores the minimum of its children. The root is therefore the leftmost pair
with the lowest rank. Merging it updates three leaves, each in logarithmic time.

Short words are merged in vectorised batches, with one tree per word in a shared array. A long word
would stall its batch for thousands of iterations, so it is merged separately using Python lists.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from orgpulse.llm.arrays import counts_to_offsets, concat_ranges

GAP = -1
_MAX_FOREST_WIDTH = 128
_FOREST_LEAVES = 1 << 17


class MergeRules:
    """BPE merge rules in rank order, given as rows of (left, right, merged) symbols."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(_pair_key(rules[:, 0], rules[:, 1]))
        self._made = rules[:, 2]
        self._no_rank = len(rules)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words between ``offsets`` until no rule applies; return tokens and offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        # Pad both ends of each word with a GAP sentinel so that every symbol has two neighbours.
        widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for width in np.unique(widths[widths <= _MAX_FOREST_WIDTH]).tolist():
            word_ids = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_ids, 1 + len(word_ids) * width // _FOREST_LEAVES
            ):
                positions = concat_ranges(offsets[batch], lengths[batch])
                cells = concat_ranges(np.arange(len(batch)) * width + 1, lengths[batch])
                grid = np.full(len(batch) * width, GAP)
                grid[cells] = symbols[positions]
                self._merge_forest(grid, cells, width)
                symbols[positions] = grid[cells]
        for word_id in np.flatnonzero(widths > _MAX_FOREST_WIDTH):
            span = slice(offsets[word_id], offsets[word_id + 1])
            symbols[span] = self._merge_alone(
                symbols[span].tolist(), int(widths[word_id])
            )
        is_token = symbols != GAP
        return symbols[is_token], counts_to_offsets(is_token)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_key(left, right))
        return np.where(ranks < 0, self._no_rank, ranks)

    def _merge_forest(self, grid: np.ndarray, occupied: np.ndarray, width: int) -> None:
        """Merge the words in ``grid`` in place. Each word is padded to ``width`` cells."""
        cells = np.arange(len(grid))
        next_pos, prev_pos = cells + 1, cells - 1
        ranks = np.full(len(grid), self._no_rank)
        ranks[occupied] = self._ranks(grid[occupied], grid[occupied + 1])
        forest = _SegmentTreeForest(ranks, width)
        starts = cells[::width]
        while len(starts := starts[forest.roots(starts) < self._no_rank * width]):
            best = forest.roots(starts)
            pos = starts + (best & (width - 1))
            predecessor = prev_pos[pos]
            removed = next_pos[pos]
            successor = next_pos[removed]
            grid[pos], grid[removed] = self._made[best // width], GAP
            next_pos[pos], prev_pos[successor] = successor, pos
            changed = np.concatenate([predecessor, pos])
            forest.update(removed, self._no_rank)
            forest.update(changed, self._ranks(grid[changed], grid[next_pos[changed]]))

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_alone(self, word: list[int], width: int) -> list[int]:
        symbols = [GAP, *word, GAP]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        tree = [self._no_rank * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            rank = self._rank_of.get(
                _pair_key(symbols[pos], symbols[next_pos[pos]]), self._no_rank
            )
            node, value = width + pos, rank * width + pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for pos in range(1, len(word)):
            update_leaf(pos)
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            removed = next_pos[pos]
            symbols[pos], symbols[removed] = int(self._made[rank]), GAP
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for changed in (removed, prev_pos[pos], pos):
                update_leaf(changed)
        return symbols[1:-1]


class _SegmentTreeForest:
    """Segment trees with ``width`` leaves each. A cell index encodes both the tree and the leaf."""

    def __init__(self, ranks: np.ndarray, width: int):
        trees = np.zeros((len(ranks) // width, 2 * width), np.int32)
        trees[:, width:] = ranks.reshape(-1, width) * width + np.arange(width)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes, self._width = trees.ravel(), width

    def roots(self, first_cells: np.ndarray) -> np.ndarray:
        return self._nodes[2 * first_cells + 1]

    def update(self, cells: np.ndarray, ranks: np.ndarray | int) -> None:
        leaf = cells & (self._width - 1)
        tree_offset = 2 * (cells - leaf)
        node = self._width + leaf
        index = tree_offset + node
        value = (ranks * self._width + leaf).astype(np.int32)
        for _ in range(self._width.bit_length() - 1):
            self._nodes[index] = value
            value = np.minimum(value, self._nodes[index ^ 1])
            node >>= 1
            index = tree_offset + node
        self._nodes[index] = value


def _pair_key(left, right):
    return (left << 32) + right
