"""Tests for token encoding, decoding and counting against ``tokenizers`` and a naive BPE merge."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orgpulse.llm import queries
from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.tokens.counting import count_tokens, find_single_token_strings
from orgpulse.llm.tokens.encoding import decode, encode
from orgpulse.llm.tokens.merge_tree import MergeRules
from orgpulse.llm.tokens.vocabulary import Vocabulary
from tests.llm.support import documents, generate_text, stored

TOKENIZER_FILES = [queries.BYTE_LEVEL, queries.WORD_LEVEL]
FRAGMENTS = [
    *"' s t re ve m ll d S a É é 1 ½ ٣ . ! Σ İ ß 漢 😀 ᄀ ᅡ \U00010d50".split(),
    *" \t\n\r\0\x1c\x85\xa0  　",
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"],
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  'll\n\nx ",
    "a<|endoftext|>b",
    "ab" * 20_000,
    generate_text(1, 700_000),
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def naive_merge(word, rules):
    while True:
        pairs = list(zip(word, word[1:], strict=False))
        matches = [
            (pairs.index((a, b)), merged_id)
            for a, b, merged_id in rules
            if (a, b) in pairs
        ]
        if not matches:
            return word
        index, merged_id = matches[0]
        word = [*word[:index], merged_id, *word[index + 2 :]]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 4), min_size=1
    ),
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=20), min_size=1, max_size=8
    ),
)
def test_merge_tree_merges_leftmost_lowest_rank_pair(merges, words):
    rules = [(*pair, merged_id) for pair, merged_id in merges.items()]
    words = [*words, (words[0] * 200)[:200]]
    offsets = counts_to_offsets([len(word) for word in words])
    tokens, offsets = MergeRules(np.array(rules)).merge(np.concatenate(words), offsets)
    merged = [chunk.tolist() for chunk in np.split(tokens, offsets[1:-1])]
    assert merged == [naive_merge(word, rules) for word in words]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TRICKY_TEXT, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(tokenizers, name, texts):
    vocabulary, reference = tokenizers(name)
    expected = [reference_token_ids(reference, text) for text in texts]
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_for_first_two_unicode_planes(tokenizers, name):
    vocabulary, reference = tokenizers(name)
    texts = [f"a{chr(code)}1" for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    expected = [
        result.ids for result in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert np.array_equal(
        vocabulary.encode(pa.array(texts))[0], np.concatenate(expected)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_count_handle_edge_case_rows(spark, tokenizers, name):
    vocabulary, reference = tokenizers(name)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = documents(spark, rows).withColumns({"ids": lit(0), "N_TOKENS": lit("clash")})
    expected = [(doc_id, reference_token_ids(reference, text)) for doc_id, text in rows]
    encoded = encode(docs, vocabulary, keep=["doc_id", "ids"]).collect()
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in encoded
    ] == expected
    counts = count_tokens(docs, vocabulary, keep=["doc_id", "N_TOKENS"]).collect()
    sizes = [len((text or "").encode()) for _, text in rows]
    assert counts == [
        (n, size, len(ids)) for (n, ids), size in zip(expected, sizes, strict=True)
    ]


def test_byte_level_encoding_round_trips(spark, tokenizers):
    vocabulary, _ = tokenizers(queries.BYTE_LEVEL)
    texts = [*EDGE_CASE_TEXTS, "".join(FRAGMENTS)]
    decoded = decode(encode(documents(spark, texts), vocabulary), vocabulary).collect()
    assert decoded == [(doc_id, text or "") for doc_id, text in enumerate(texts)]


def test_decode_handles_null_unknown_and_partial_ids(spark, tokenizers):
    vocabulary, reference = tokenizers(queries.BYTE_LEVEL)
    ids = [*reference_token_ids(reference, "a😀")[:-1], 99_999, 50_256]
    rows = [(1, None), (2, np.array(ids, "<u4").tobytes())]
    decoded = decode(spark.createDataFrame(rows, "doc_id long, ids binary"), vocabulary)
    assert decoded.collect() == [(1, ""), (2, reference.decode(ids, False))]


def test_empty_table(spark, tokenizers):
    vocabulary = tokenizers(queries.WORD_LEVEL)[0]
    empty_df = documents(spark, [])
    assert decode(encode(empty_df, vocabulary), vocabulary).isEmpty()
    assert count_tokens(empty_df, vocabulary).isEmpty()


def write_modified_tokenizer(tmp_path, **overrides):
    config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / queries.BYTE_LEVEL).read_text()
    )
    byte_tokens = {
        token: n for token, n in config["model"]["vocab"].items() if len(token) == 1
    }
    config["model"] |= overrides | {"vocab": byte_tokens | overrides.get("vocab", {})}
    (tmp_path / "altered.json").write_text(json.dumps(config))
    return str(tmp_path / "altered.json")


def test_unreachable_token_is_excluded_from_single_token_fast_path(spark, tmp_path):
    tokens = {"bc": 256, "ab": 257, "abc": 258}
    merges = ["b c", "a b", "ab c"]
    vocabulary = Vocabulary.load(
        write_modified_tokenizer(tmp_path, vocab=tokens, merges=merges)
    )
    assert {b"ab", b"bc", b"abc"} & set(
        find_single_token_strings(vocabulary).to_pylist()
    ) == {b"ab", b"bc"}
    counts = count_tokens(documents(spark, ["ab", "abc"]), vocabulary)
    assert [row.n_tokens for row in counts.collect()] == [1, 2]


def test_unsupported_tokenizer_config_raises(tmp_path):
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load(write_modified_tokenizer(tmp_path, dropout=0.1))


def test_round_trip_query_matches_reference(spark, sample_sources, tokenizers):
    reference = tokenizers(queries.WORD_LEVEL)[1]
    expected = []
    for doc in stored(sample_sources, "documents"):
        ids = reference_token_ids(reference, doc["text"])
        contents = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_sources).collect()) == sorted(
        expected
    )


def test_token_counts_query_matches_reference(spark, sample_sources, tokenizers):
    reference = tokenizers(queries.BYTE_LEVEL)[1]
    expected = []
    for doc in stored(sample_sources, "documents"):
        num_tokens = len(reference_token_ids(reference, doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), num_tokens, num_tokens > 512)
        )
    assert sorted(queries.token_counts(spark, sample_sources).collect()) == sorted(
        expected
    )
