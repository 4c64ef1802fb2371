"""Encode documents to token ids and decode them back to text, without a shuffle.

Each row's ids are stored as one binary value of little-endian unsigned 32-bit integers, the layout
that training data loaders memory-map.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from orgpulse.llm.tasks import (
    Columns,
    binary_array,
    flatten_bytes,
    map_values,
    sanitize_text,
)
from orgpulse.llm.tokens.vocabulary import ID_TYPE, Vocabulary

ID_BYTES = ID_TYPE.itemsize


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full ``text`` and return the ``keep`` columns plus ``ids``.

    No special tokens are added, but those that appear in the text are encoded to their ids. Null
    and empty texts produce no ids. Duplicate rows are encoded independently, and any existing
    ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        return [binary_array(*broadcast_vocab.value.encode(texts))]

    return map_values(docs, sanitize_text(), encode_batch, "ids binary", keep)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids``, including special tokens, and return the ``keep`` columns plus ``text``.

    Null ids decode to an empty string. A byte-level vocabulary restores the original text exactly;
    a word-level one returns space-separated token names.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> Columns:
        data, offsets = flatten_bytes(ids)
        return [broadcast_vocab.value.decode(data.view(ID_TYPE), offsets // ID_BYTES)]

    return map_values(df, coalesce("ids", lit(b"")), decode_batch, "text string", keep)
