r"""Split texts into pre-tokens, whose boundaries BPE merges never cross.

Two families of split patterns are supported. Both split at boundaries between letters, digits,
whitespace and other characters, so a whole batch can be split with a few array operations:

- byte-level: ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
- word-level: ``WORD_PATTERN``, on NFC-normalised, lowercased text, with whitespace dropped.

Character classes and the normalisation of rare characters depend on the Unicode version. Both are
delegated to the ``tokenizers`` library so that the results match its output.
"""

import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from orgpulse.llm.arrays import counts_to_offsets, concat_ranges
from orgpulse.llm.tasks import binary_array

# The split pattern for word-level vocabularies, and the contraction suffixes it matches.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


class PreTokenizer:
    """Byte-level or word-level text splitter. Each special token is one unmodified pre-token."""

    def __init__(self, word_level: bool, specials: Sequence[str]):
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_level = word_level
        self._kinds = _build_char_class_table()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as bytes, and the offset of each text's first pre-token."""
        segments, specials, text_offsets = self._segments(texts.to_pylist())
        joined = "".join(segments)
        bounds = counts_to_offsets([len(seg) for seg in segments])
        code_points = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), "<u4")
        classes = self._kinds[code_points]
        is_start = self._cuts(code_points, classes, bounds)
        is_start[concat_ranges(bounds[specials] + 1, np.diff(bounds)[specials] - 1)] = (
            False
        )

        data = np.frombuffer(f"{joined}\0".encode(), np.uint8)
        starts = np.flatnonzero(is_start[: len(joined) + 1])
        pretokens = binary_array(data, np.flatnonzero((data & 0xC0) != 0x80)[starts])
        offsets = np.searchsorted(starts, bounds[text_offsets])
        if self._word_level:
            non_space = classes[starts[:-1]] != _SPACE
            return pretokens.filter(non_space), counts_to_offsets(non_space)[offsets]
        return pretokens, offsets

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, list[int]]:
        """Separate special tokens from the text between them so each is split independently."""
        segments = []
        special_indices = []
        text_offsets = [0]
        for text in texts:
            parts = self._special.split(text)
            if self._word_level:
                parts[::2] = map(_normalize_nfc_lowercase, parts[::2])
            special_indices += range(len(segments) + 1, len(segments) + len(parts), 2)
            segments += parts
            text_offsets.append(len(segments))
        return segments, np.array(special_indices, np.int64), text_offsets

    def _cuts(
        self, code_points: np.ndarray, classes: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        is_boundary = np.zeros(len(classes), bool)
        is_boundary[bounds] = True
        is_start = is_boundary.copy()
        is_start[1:] |= classes[1:] != classes[:-1]
        if self._word_level:
            is_start |= classes == _DIGIT
        else:
            # Split off the last whitespace before a word; attach it to the word if it is a space.
            is_last_space = (classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
            is_start[:-1] |= is_last_space
            is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
        for suffix in _CONTRACTIONS:
            pos = apostrophes
            for offset, letter in enumerate(suffix, 1):
                pos = pos[
                    (code_points[pos + offset] == ord(letter))
                    & ~is_boundary[pos + offset]
                ]
            is_start[pos + 1], is_start[pos + 1 + len(suffix)] = False, True
        return is_start


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "replace")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for plane in range(0, len(all_chars), 1 << 16):
            for _, (start, end) in matcher.pre_tokenize_str(
                all_chars[plane : plane + (1 << 16)]
            ):
                classes[plane + start : plane + end] = char_class
    return classes


def _normalize_nfc_lowercase(text: str) -> str:
    if unicodedata.is_normalized("NFC", text) and all(
        map(_has_consistent_lowercase, set(text))
    ):
        return text.lower()
    return normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str(text)


@cache
def _has_consistent_lowercase(character: str) -> bool:
    """Return whether Python and ``tokenizers`` lowercase the character identically within a word.

    Returns False for characters that are unassigned in Python's Unicode database.
    """
    word = f"a{character}"
    is_assigned = unicodedata.category(character) != "Cn"
    return is_assigned and word.lower() == normalizers.Lowercase().normalize_str(word)
