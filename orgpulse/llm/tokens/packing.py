"""Pack token ids into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split only when they exceed the sequence length. The packing plan depends only on the
histogram of piece lengths, whose size is bounded by the sequence length regardless of corpus size.
Each piece is then assigned a slot in the plan by its index among the pieces of the same length.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orgpulse.llm.tokens.encoding import ID_BYTES
from orgpulse.operators.skew import get_shuffle_partitions
from orgpulse.sinks.scratch import materialize

_PIECES_PER_BUCKET = 256
_UNHASHABLE_TYPE_PATTERN = r"\b(map<|variant\b(?!:))"


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``. A row with
    null or empty ids produces one piece containing only ``end_id``.
    """
    terminated = concat(
        coalesce("ids", lit(b"")), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    last_index = col("doc_tokens") - 1
    starts = explode(
        sequence(lit(0).cast("long"), last_index, lit(capacity).cast("long"))
    )
    return (
        encoded.select("doc_id", terminated.alias("ids"))
        .withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("long"))
        .withColumn("start", starts)
        .select(
            "doc_id",
            "start",
            least(col("doc_tokens") - col("start"), lit(capacity)).alias("length"),
            "doc_tokens",
            substring("ids", col("start") * ID_BYTES + 1, capacity * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other
    columns pass through unless an output column replaces them. Duplicate rows and rows with a null
    id each get their own slot. Ties between equal-length pieces depend on their content and the
    number of shuffle partitions, never on row order, so task retries are deterministic. Empty input
    returns an empty DataFrame.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(materialized.groupBy("length").count().collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    numbered = _number_within_length(materialized, histogram, capacity)
    slots = _build_slots(materialized.sparkSession, histogram, capacity)
    slot_idx = col("number") - col("first_number")
    return (
        numbered.join(broadcast(slots), "length")
        .filter((slot_idx >= 0) & (col("number") < col("end_number")))
        .select(
            "piece.*",
            expr("first_sequence + (number - first_number) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_idx % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and ``pieces``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    position_cols = ["offset", "doc_id", "start", "length"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct(*position_cols, "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    max_padding = lit(pad_id.to_bytes(ID_BYTES, "little") * capacity)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(token_ids, substring(max_padding, 1, pad_length * ID_BYTES)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def iter_minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover the histogram, as (copies per length, repeat count) pairs.

    Each pattern starts with the longest remaining piece, so long pieces are not left until the end.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        remaining -= {length: copies * repeats for length, copies in pattern.items()}
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the copies of each length that best fill ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Copies are split into groups of
    1, 2, 4 and so on (binary decomposition), which can be combined to form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not (prev_reachable >> target) & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _build_slots(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Map piece number ranges to sequence positions, with one row per pattern and length.

    After each pattern, some length has fewer pieces left than the pattern needs, and at most half
    its previous count. This bounds the number of patterns by a small multiple of ``capacity``.
    """
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, repeats in iter_minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            end = assigned[length] + copies * repeats
            slots.append((length, assigned[length], end, copies, sequence_id, offset))
            assigned[length] = end
            offset += length * copies
        sequence_id += repeats
    names = [
        "length",
        "first_number",
        "end_number",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))


def _number_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Number the pieces of each length from 0, salting common lengths to avoid skew."""
    max_salts = get_shuffle_partitions(pieces.sparkSession)
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    num_salts = from_json(
        lit(str((1 + counts // _PIECES_PER_BUCKET).tolist())), "array<long>"
    )
    salt = pmod(
        xxhash64("doc_id", "start"), least(num_salts[col("length")], lit(max_salts))
    )
    salted = pieces.select(struct("*").alias("piece"), "length", salt.alias("lot"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", (running_count - col("count")).alias("earlier"))
    )
    hashable_cols = (
        name
        for name, dtype in pieces.dtypes
        if not re.search(_UNHASHABLE_TYPE_PATTERN, dtype)
    )
    row_hash = xxhash64(*(col("piece")[name] for name in hashable_cols))
    window = Window.partitionBy("length", "lot").orderBy(
        "piece.doc_id", "piece.start", row_hash
    )
    number = col("earlier") + row_number().over(window) - 1
    return salted.join(offsets, ["length", "lot"]).select(
        "piece", "length", number.alias("number")
    )
