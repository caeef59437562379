r"""Pre-tokenize a batch of texts into the words within which a byte-level tokenizer applies its merges.

Words are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`. A word
boundary depends only on the few characters around it, so boundary detection is vectorized over the whole batch.
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers

from themeloom.llm.arrays import counts_to_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
# English contraction suffixes, which stay attached to their apostrophe.
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
_SURROGATES = slice(0xD800, 0xE000)
# Higher Unicode planes are unassigned, private use, or contain only format characters.
_END_OF_SCRIPTS = 0x40000


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using the Unicode tables of `tokenizers`, which may differ from Python's."""
    code_points = np.arange(_END_OF_SCRIPTS, dtype="<u4")
    code_points[_SURROGATES] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


def split_words(
    texts: list[str], classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 bytes of all words and the word count of each text. A special token is a single word."""
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    split_texts = [special_pattern.split(text) for text in texts]
    segments = [segment for parts in split_texts for segment in parts]
    joined = "".join(segments)
    offsets = counts_to_offsets([len(segment) for segment in segments])
    is_start = _word_starts(joined, offsets, classes)
    for segment, start in zip(segments, offsets.tolist()):
        if segment in special_tokens:
            is_start[start + 1 : start + len(segment)] = False

    encoded = joined.encode()
    byte_offsets = np.flatnonzero(
        np.frombuffer(encoded + b" ", np.uint8) & 0xC0 != 0x80
    )
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(encoded)]
    counts = np.diff(
        np.searchsorted(
            starts, offsets[counts_to_offsets([len(parts) for parts in split_texts])]
        )
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers), counts


def _word_starts(joined: str, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a per-character mask of word starts for the segments at `offsets`, plus a trailing end marker."""
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = classes.take(code_points)
    is_start = np.zeros(len(code_points) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a space, it becomes the word's prefix.
    is_start[offsets] = False
    is_last_space = (char_classes == _SPACE) & is_start[1:]
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points == ord(" ")))
    is_start[offsets] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for start, end in zip(
        apostrophes.tolist(),
        offsets[np.searchsorted(offsets, apostrophes, "right")].tolist(),
    ):
        if contraction := _CONTRACTION.match(joined, start, end):
            is_start[start + 1], is_start[contraction.end()] = False, True
    return is_start
