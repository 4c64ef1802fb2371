"""BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orgpulse.llm.arrays import counts_to_offsets
from orgpulse.llm.tasks import flatten_bytes, list_array
from orgpulse.llm.tokens.merge_tree import MergeRules
from orgpulse.llm.tokens.pretokens import WORD_PATTERN, PreTokenizer

ID_TYPE = np.dtype("<u4")

# Required settings for the two supported tokenizer types. Extra settings in a file are ignored.
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "decoder": {"type": "ByteLevel"},
}
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {"pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "decoder": None,
}
_SUPPORTED_MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "ignore_merges": False,
}
_SUPPORTED_SPECIAL_TOKEN_CONFIG = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer state that a task needs to encode and decode, about the size of the source file."""

    splitter: PreTokenizer
    rules: MergeRules
    byte_symbols: np.ndarray
    last_byte_symbols: np.ndarray
    specials: dict[bytes, int]
    word_end: bytes
    token_bytes: pa.Array
    # Set when the tokenizer has no decoder, in which case ids decode to space-separated names.
    token_names: pa.Array | None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file; raise ValueError if its configuration is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        word_level = _json_contains(config, _WORD_LEVEL_CONFIG)
        is_supported = _json_contains(
            [model, *added_tokens],
            [_SUPPORTED_MODEL_CONFIG]
            + [_SUPPORTED_SPECIAL_TOKEN_CONFIG] * len(added_tokens),
        )
        if not (
            is_supported and (word_level or _json_contains(config, _BYTE_LEVEL_CONFIG))
        ):
            raise ValueError(
                f"{path} is neither a byte-level nor a word-level BPE tokenizer"
            )

        ids, alphabet = model["vocab"], _byte_alphabet()
        word_end = model["end_of_word_suffix"] or ""
        specials = {token["content"]: token["id"] for token in added_tokens}
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        id_to_name = {token_id: name for name, token_id in (ids | specials).items()}
        names = [
            id_to_name.get(token_id, "") for token_id in range(max(id_to_name) + 1)
        ]
        byte_map = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [
            n.encode() if n in specials else bytes(map(byte_map.get, n)) for n in names
        ]
        return cls(
            splitter=PreTokenizer(word_level, list(specials)),
            rules=MergeRules(
                np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
            ),
            byte_symbols=np.array([ids[char] for char in alphabet]),
            last_byte_symbols=np.array([ids[char + word_end] for char in alphabet]),
            specials={name.encode(): token_id for name, token_id in specials.items()},
            word_end=word_end.encode(),
            token_bytes=pa.array(token_bytes, pa.binary()),
            token_names=pa.array(names, pa.string()) if word_level else None,
        )

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each pre-token."""
        data, offsets = flatten_bytes(pretokens)
        last_pos = offsets[1:] - 1
        symbols = self.byte_symbols[data]
        symbols[last_pos] = self.last_byte_symbols[data[last_pos]]
        mask = np.ones(len(symbols), bool)
        for special_token, token_id in self.specials.items():
            for i in pc.indices_nonzero(pc.equal(pretokens, special_token)).to_pylist():
                mask[offsets[i] : last_pos[i]], symbols[last_pos[i]] = False, token_id
        tokens, offsets = self.rules.merge(
            symbols[mask], counts_to_offsets(mask)[offsets]
        )
        return list_array(tokens.astype(ID_TYPE), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, merging each distinct pre-token only once."""
        pretokens, offsets = self.splitter.split(texts)
        distinct = pretokens.dictionary_encode()
        tokens = self.merge(distinct.dictionary).take(distinct.indices)
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        is_known = ids < len(self.token_bytes)
        if not is_known.all():
            ids = ids[is_known]
            offsets = counts_to_offsets(is_known)[offsets]
        if self.token_names is not None:
            return pc.binary_join(list_array(self.token_names.take(ids), offsets), " ")
        joined = pc.binary_join(list_array(self.token_bytes.take(ids), offsets), b"")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallbacks = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in chars
    ]


def _json_contains(found, expected) -> bool:
    """Return whether ``found`` recursively matches ``expected``, ignoring extra object keys."""
    if isinstance(expected, dict):
        return isinstance(found, dict) and all(
            _json_contains(found.get(key), value) for key, value in expected.items()
        )
    if isinstance(expected, list):
        return len(found or []) == len(expected) and all(
            map(_json_contains, found, expected)
        )
    return (found or None) == (expected or None)
