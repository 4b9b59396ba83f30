"""Vectorized pre-tokenization of text batches for byte-level BPE.

Token boundaries match ``SPLIT_PATTERN``. They are derived from the class of each character and its
neighbours using array operations, which is about ten times faster than running the regex.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from ebbwatch.llm.pieces import from_byte_buffer, to_byte_buffer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using tiktoken's regex engine.

    Libraries follow different Unicode versions and disagree on a few thousand rare characters.
    Round-tripping through an encoding without merges keeps only the characters its pattern matches.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    encoding_kwargs = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    classes = np.full(1 << 21, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        encoding = tiktoken.Encoding("sieve", pat_str=pattern, **encoding_kwargs)
        matched = encoding.decode(encoding.encode_ordinary(characters))
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _classes_by_byte(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = class_table[data]
    lead_indices = np.flatnonzero(data >= 0xC0)
    lengths = (
        2 + (data[lead_indices] >= 0xE0).astype(np.uint8) + (data[lead_indices] >= 0xF0)
    )
    for length in (2, 3, 4):
        starts = lead_indices[
            (lengths == length) & (lead_indices + length <= len(data))
        ]
        code_points = (data[starts] & (0x7F >> length)).astype(np.int32)
        for byte_offset in range(1, length):
            code_points = code_points << 6 | data[starts + byte_offset] & 0x3F
        classes[starts[:, None] + np.arange(length)] = class_table[code_points, None]
    return classes


def split_pre_tokens(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pre-tokens of all texts and per-text offsets. Nulls are treated as empty.

    ``class_table`` is the lookup table from :func:`character_classes`.
    """
    data, offsets = to_byte_buffer(texts)
    classes = _classes_by_byte(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, attach it to the word.
    is_space = classes == _SPACE
    word_starts = (
        np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]) + 1
    )
    prev_char_starts = word_starts - 1
    for _ in range(2):
        prev_char_starts -= (data[prev_char_starts] & 0xC0 == 0x80) & ~is_text_boundary[
            prev_char_starts
        ]
    is_token_boundary[prev_char_starts] = True
    is_token_boundary[word_starts[data[prev_char_starts] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for byte_offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + byte_offset]]
            starts = starts[data[starts + byte_offset] == contraction[byte_offset]]
        is_token_boundary[starts + 1] = False
        is_token_boundary[starts + len(contraction)] = True

    token_offsets = np.flatnonzero(is_token_boundary)
    return from_byte_buffer(data, token_offsets), np.searchsorted(
        token_offsets, offsets
    )
