"""Exact token counting, with a fast path for pre-tokens that encode to a single token.

Vocabulary membership does not guarantee a single token: a higher-priority merge can make a
string's own token unreachable. Each vocabulary string is therefore merged once, before any
document is read, and only those that produce one token use the fast path.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.tasks import Columns, map_values, sanitize_text
from orgpulse.llm.tokens.vocabulary import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token."""
    token_bytes = vocabulary.token_bytes.to_pylist()
    strings = {token.removesuffix(vocabulary.word_end) for token in token_bytes} - {b""}
    candidates = pa.array(sorted(strings), pa.binary())
    return candidates.filter(pc.equal(vocabulary.merge(candidates).value_lengths(), 1))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each row's ``text``.

    Counts cover the full text and match ``encode``; null and empty texts have zero bytes and
    tokens. Duplicate rows are counted independently, and the output columns replace any existing
    columns with the same names. Empty input returns an empty DataFrame.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary))
    )

    def count_batch(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), _count_batch_tokens(texts, *broadcast.value)

    return map_values(
        docs, sanitize_text(), count_batch, "n_bytes long, n_tokens long", keep
    )


def _count_batch_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_tokens: pa.Array
) -> np.ndarray:
    pretokens, offsets = vocabulary.splitter.split(texts)
    distinct = pretokens.dictionary_encode()
    misses = pc.indices_nonzero(
        pc.invert(pc.is_in(distinct.dictionary, single_tokens))
    ).to_numpy()
    counts = np.ones(len(distinct.dictionary), np.int64)
    counts[misses] = vocabulary.merge(distinct.dictionary.take(misses)).value_lengths()
    return np.diff(counts_to_offsets(counts[distinct.indices.to_numpy()])[offsets])
