"""Exact substring deduplication using a distributed suffix merge sort.

Documents are hash-partitioned into bounded-size blocks, the only shuffle of their text. Then:

1. Blocks exchange anchor fingerprints (see ``suffix_sample``) to find the anchors that occur only
   once in the corpus. Those cannot be part of a duplicate and are not sorted.
2. Each block sorts the suffixes at its remaining anchors and sends them to the merge groups as
   front-coded runs, deduplicated within the block.
3. Each group merges its runs with a loser tree. This yields one partition of the sparse suffix
   array and its LCP array, which are used to identify duplicate windows.
4. Each block receives the duplicate extents and removes those spans from its texts.

Both exchanges use as many levels as the block count requires (see ``exchange``). Hashes are used
only for routing and pruning: every removal is based on an exact byte comparison. Each step is
deterministic and independent of input order, so Spark can safely retry it after executor loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.dedup.exchange import (
    MESSAGE_SCHEMA,
    Grid,
    flatten_contents,
    sort_by_receiver,
    build_messages,
    get_receiver,
    build_replies,
)
from orgpulse.llm.dedup.suffix_runs import SortedRun, front_code, merge_runs
from orgpulse.llm.dedup.suffix_sample import (
    GROUP_BYTES,
    HOT,
    PAD_BYTE,
    SHARED,
    UNIQUE,
    Block,
    SortedSuffixSample,
    Windows,
    hash_to_group,
)
from orgpulse.llm.tasks import (
    binary_array,
    repartition_and_group,
    get_passthrough_schema,
    list_array,
    sanitize_text,
)
from orgpulse.sinks.scratch import materialize

_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)
_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("log_count", "u1")])
# The upper 32 bits of a fingerprint select its group, so the group only receives the lower 32.
_SHORT_COUNT_DTYPE = np.dtype([("hash", "<u4"), ("log_count", "u1")])
_MIN_BLOCK_BYTES = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    keep: Sequence[str] = ("doc_id",),
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    hot_occurrences: int = 1 << 14,
    max_fan: int = 1 << 15,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a lower ``doc_id``.

    Each output row has the ``keep`` columns, ``n_bytes`` (the UTF-8 size of the original ``text``),
    ``spans`` (the maximal removed ranges) and ``kept`` (the remaining bytes). The new columns
    replace any of the same name. Duplicates are detected in the original input and never cross
    document boundaries. With ``whole_characters``, spans are expanded to character boundaries so
    that ``kept`` is valid UTF-8.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Empty input produces an empty result.

    Three tuning parameters control the execution without affecting the result. A task holds one
    block at a time: about ``block_bytes`` of text, even with many duplicate rows, or an entire
    document if it is larger. Anchors that occur more than ``hot_occurrences`` times are spread
    across all merge groups. ``max_fan`` caps the number of runs per merge. A second merge level
    roughly doubles the shuffle size, so by default it is only used above 128 GiB of text, where
    runs become too short.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_schema = get_passthrough_schema(docs, keep, result_schema)
    input_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
            "order"
        ),
        sanitize_text().cast("binary").alias("bytes"),
        *(
            col(f"`{name}`").alias(f"carried_{i}")
            for i, name in enumerate(passthrough_schema.names)
        ),
    )
    collapsed_df, total_bytes = _collapse_identical_rows(
        input_df, min_bytes, block_bytes
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = 1 + max(
        total_bytes // block_bytes,
        min(total_bytes // _MIN_BLOCK_BYTES, 4 * parallelism),
    )
    windows = Windows(min_bytes)
    grid = Grid.covering(num_blocks, max_fan)
    counter = _FingerprintCounter(grid, hot_occurrences)
    merger = _SuffixMerger(grid, windows)
    processor = _BlockProcessor(counter, merger, whole_characters)

    assigned_df = collapsed_df.withColumn(
        "block", pmod(xxhash64("order", "bytes", "lot"), grid.size)
    )
    blocks = repartition_and_group(assigned_df.drop("lot"), "block")
    fingerprints_df = blocks.applyInArrow(
        lambda texts: processor.announce(texts), MESSAGE_SCHEMA
    )
    runs_df = blocks.cogroup(
        repartition_and_group(grid.ask(fingerprints_df, counter), "sender")
    ).applyInArrow(
        lambda texts, states: processor.send_runs(texts, states), MESSAGE_SCHEMA
    )
    deduped_df = blocks.cogroup(
        repartition_and_group(grid.ask(runs_df, merger), "sender")
    ).applyInArrow(
        lambda texts, replies: processor.cut(texts, replies),
        StructType(
            [*collapsed_df.drop("order", "bytes", "lot").schema, *result_schema]
        ),
    )
    copy_index = explode(sequence(lit(1), col("copies")))
    return (
        deduped_df.withColumn("copies", copy_index)
        .drop("copies")
        .toDF(*passthrough_schema.names, *result_schema.names)
    )


def _collapse_identical_rows(
    df: DataFrame, padding: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``copies`` count, and the total padded size of the input in bytes.

    Identical rows would all hash to the same block. To avoid this skew, when the rows of one id
    exceed the block size they are counted before the shuffle and emitted once per ``lot``, a batch
    of copies that fills one block.
    """
    padded_size = length("bytes") + padding
    id_stats_df = df.groupBy("order").agg(
        count("*").alias("rows"), F.sum(padded_size).alias("size")
    )
    skewed_id = when((col("rows") > 1) & (col("size") > block_bytes), col("order"))
    sizes_df = materialize(
        id_stats_df.groupBy(skewed_id.alias("order")).agg(F.sum("size").alias("size"))
    )
    total_bytes, num_skewed_ids = sizes_df.agg(F.sum("size"), count("order")).first()
    single_copy_df = df.withColumns(
        {"copies": lit(1).cast("long"), "lot": lit(0).cast("long")}
    )
    if not num_skewed_ids:
        return single_copy_df, total_bytes or 0
    batch_size = ceil(block_bytes / padded_size)
    collapsed_df = materialize(
        df.join(sizes_df, "order", "semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("lot", explode(sequence(lit(0), col("copies") - 1, batch_size)))
        .withColumn("copies", least(col("copies") - col("lot"), batch_size))
    )
    return (
        single_copy_df.join(sizes_df, "order", "anti").unionByName(collapsed_df),
        total_bytes,
    )


@dataclass(frozen=True)
class _FingerprintCounter:
    """Classifies each fingerprint as unique, shared or hot by its approximate occurrence count."""

    grid: Grid
    hot_occurrences: int

    def send(
        self, sender: int, level: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        records = np.empty(
            len(hashes),
            _SHORT_COUNT_DTYPE if self.grid.is_last(level) else _COUNT_DTYPE,
        )
        records["hash"], records["log_count"] = hashes, np.round(np.log2(counts))
        receivers, offsets = self.grid.route(
            sender, level, hash_to_group(hashes, self.grid.size)
        )
        return build_messages(
            sender, receivers, offsets, binary_array(records, offsets)
        )

    def pass_on(self, messages: pa.Table, level: int) -> pa.Table:
        hashes, totals, _ = self._summed(messages, _COUNT_DTYPE)
        return self.send(get_receiver(messages), level, hashes, totals)

    def decide(self, messages: pa.Table) -> pa.Table:
        _, totals, inverse = self._summed(messages, _SHORT_COUNT_DTYPE)
        states = np.select(
            [totals == 1, totals <= self.hot_occurrences], [UNIQUE, SHARED], HOT
        )
        return build_replies(messages, states.astype(np.uint8)[inverse])

    def pass_back(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        *_, inverse = self._summed(messages, _COUNT_DTYPE)
        return build_replies(
            messages, flatten_contents(sort_by_receiver(replies))[inverse]
        )

    @staticmethod
    def _summed(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, ...]:
        """Return the distinct hashes, their total counts and the inverse indices."""
        records = flatten_contents(messages).view(dtype)
        hashes, inverse = np.unique(records["hash"], return_inverse=True)
        return hashes, np.bincount(inverse, 2.0 ** records["log_count"]), inverse


@dataclass(frozen=True)
class _SuffixMerger:
    """Merges sorted runs and replies with the extent of the duplicate windows around each suffix.

    Until the last level, each row is prefixed with its group id, which front coding mostly elides.
    A message with a negative receiver is a loopback and is returned to its block unchanged.
    """

    grid: Grid
    windows: Windows

    def send(
        self, sender: int, level: int, rows: np.ndarray, doc_ids: np.ndarray
    ) -> pa.Table:
        group_ids = rows[:, :GROUP_BYTES].copy().view(">u4").ravel().astype(np.int64)
        receivers, offsets = self.grid.route(sender, level, group_ids)
        if self.grid.is_last(level):
            encoded_runs = front_code(
                rows[:, GROUP_BYTES:], doc_ids, offsets, self.windows.length
            )
        else:
            encoded_runs = front_code(rows, doc_ids, offsets, rows.shape[1])
        return build_messages(sender, receivers, offsets, encoded_runs)

    def pass_on(self, messages: pa.Table, level: int) -> pa.Table:
        if get_receiver(messages) < 0:
            return messages.schema.empty_table()
        merged, _, is_new = self._merged_whole(messages)
        min_doc_ids = np.minimum.reduceat(merged.doc_ids, np.flatnonzero(is_new))
        return self.send(
            get_receiver(messages), level, merged.rows[is_new], min_doc_ids
        )

    def decide(self, messages: pa.Table) -> pa.Table:
        if get_receiver(messages) < 0:
            return messages
        merged, order = self._merged(messages, self.windows.width, self.windows.length)
        return self._verdicts(messages, order, self.windows.repeated_extents(merged))

    def pass_back(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        """Relay each row's reply to its earliest document and mark later copies fully duplicate."""
        if get_receiver(messages) < 0:
            return messages
        merged, order, is_new = self._merged_whole(messages)
        inverse = np.cumsum(is_new) - 1
        min_doc_ids = np.minimum.reduceat(merged.doc_ids, np.flatnonzero(is_new))
        is_duplicate = merged.doc_ids > min_doc_ids[inverse]
        extents = _decode_extents(sort_by_receiver(replies))[inverse]
        extents[is_duplicate] = self.windows.whole_extents(
            merged.rows[is_duplicate, GROUP_BYTES:]
        )
        return self._verdicts(messages, order, extents)

    def _merged_whole(self, runs: pa.Table) -> tuple[SortedRun, np.ndarray, np.ndarray]:
        """Merge on the full row, also returning a mask of rows that differ from the previous one."""
        width = GROUP_BYTES + self.windows.width
        merged, order = self._merged(runs, width, width)
        return merged, order, merged.lcps < width

    @staticmethod
    def _merged(runs: pa.Table, width: int, depth: int) -> tuple[SortedRun, np.ndarray]:
        return merge_runs(
            runs["content"].to_pylist(), runs["size"].to_numpy(), width, depth
        )

    @staticmethod
    def _verdicts(
        runs: pa.Table, order: np.ndarray, merged_extents: np.ndarray
    ) -> pa.Table:
        extents = np.empty((len(order), 2), "<u2")
        extents[order] = merged_extents
        return build_replies(runs, extents.view("<u4").ravel())


@dataclass(frozen=True)
class _BlockProcessor:
    """Runs the per-block stages before, between and after the two exchanges.

    To map replies back to positions, a block re-sorts its sample, which is cheaper than shuffling
    the positions. It passes itself the anchor states needed for this in a loopback message.
    """

    census: _FingerprintCounter
    sort: _SuffixMerger
    whole_characters: bool

    def announce(self, texts: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            self._block(texts).fingerprints(), return_counts=True
        )
        return self.census.send(texts["block"][0].as_py(), 0, hashes, counts)

    def send_runs(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        block_id = texts["block"][0].as_py()
        states = flatten_contents(sort_by_receiver(replies))
        sample = SortedSuffixSample(self._block(texts), states, self.sort.grid.size)
        loopback = build_messages(
            block_id, [-1 - block_id], [0, len(states)], [states.tobytes()]
        )
        runs = self.sort.send(block_id, 0, sample.grouped_rows, sample.doc_ids)
        return pa.concat_tables([loopback, runs])

    def cut(self, texts: pa.Table, replies: pa.Table) -> pa.Table:
        block = self._block(texts)
        replies = sort_by_receiver(replies)
        sample = SortedSuffixSample(
            block, flatten_contents(replies[:1]), self.sort.grid.size
        )
        starts, ends = sample.repeated_spans(_decode_extents(replies[1:]))
        if self.whole_characters:
            starts = _snap_to_char_boundary(block.data, starts, -1)
            ends = _snap_to_char_boundary(block.data, ends, 1)
        starts, ends = _merge_spans(starts, ends)

        deltas = np.zeros(len(block.data), np.int8)
        deltas[starts], deltas[ends] = 1, -1
        kept_bytes = block.data[
            (np.cumsum(deltas, dtype=np.int8) == 0) & (block.data != PAD_BYTE)
        ]
        span_offsets = np.searchsorted(starts, block.starts)
        doc_starts = np.repeat(block.starts[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        passthrough = texts.drop_columns(["order", "bytes", "block"])
        result = {name: passthrough[name] for name in passthrough.column_names}
        kept_offsets = (
            counts_to_offsets(block.sizes)
            - counts_to_offsets(ends - starts)[span_offsets]
        )
        result |= {"n_bytes": block.sizes, "spans": list_array(spans, span_offsets)}
        return pa.table(result | {"kept": binary_array(kept_bytes, kept_offsets)})

    def _block(self, texts: pa.Table) -> Block:
        return Block(
            texts["bytes"].to_pylist(), texts["order"].to_numpy(), self.sort.windows
        )


def _decode_extents(replies: pa.Table) -> np.ndarray:
    return flatten_contents(replies).view("<u2").reshape(-1, 2)


def _snap_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    while (is_continuation_byte := (data[positions] & 0xC0) == 0x80).any():
        positions = positions + step * is_continuation_byte
    return positions


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
