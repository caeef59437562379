"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Removing the last token from a string's encoding gives the encoding of the remaining prefix. Each prefix therefore
has a unique last token: the only token ending there that BPE would keep separate from the preceding token. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and the ids are recovered by backtracking.
Encoding time is linear in the word length, even for very long words.
"""

import json
import math
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from themeloom.llm.arrays import from_lists, counts_to_offsets, run_start_mask, to_lists
from themeloom.llm.pretokens import character_classes, split_words
from themeloom.llm.workers import prepare_workers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes that a tokenizer file stores as their own code points. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_N_BYTES = 256
_BATCH_BYTES = 2 << 20
_REMEMBERED_PAIRS = 200_000
_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32


def default_tokenizer_path() -> str:
    """Return the path to `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"give a tokenizer's path, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return os.path.join(tokenizer_dir, DEFAULT_TOKENIZER)


class Tokenizer:
    """Encodes and decodes DataFrame text columns using a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load a `tokenizers` JSON file from `path`, which defaults to `default_tokenizer_path()`."""
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            vocabulary = Vocabulary.from_json(json.load(file))
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "token_ids"
    ) -> DataFrame:
        """Add a column of token ids. Null or empty text gives an empty array; special tokens map to their ids.

        Each text is encoded in full and independently, using about 30 bytes of memory per input byte. An existing
        `output_col` is overwritten, and an empty DataFrame stays empty.
        """
        vocabulary = self._vocabulary

        @arrow_udf("ARRAY<INT>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to the column.
        return df.withColumn(output_col, encode_texts.asNondeterministic()(text_col))

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocabulary = self._vocabulary

        @arrow_udf("STRING")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return df.withColumn(output_col, decode_ids(ids_col))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one UDF, returning `ids` (little-endian 32-bit integers) and the `decoded` text."""
        vocabulary = self._vocabulary

        @arrow_udf("STRUCT<ids: BINARY, decoded: STRING>")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            id_lists = vocabulary.value.encode(texts)
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists],
                pa.binary(),
            )
            return pa.StructArray.from_arrays(
                [packed, vocabulary.value.decode(id_lists)], ["ids", "decoded"]
            )

        return encode_and_decode.asNondeterministic()(text)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. Tokens are stored as strings with one code point per byte (Latin-1)."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special_ids: dict[str, int]
    character_classes: np.ndarray

    @classmethod
    def from_json(cls, spec: dict) -> "Vocabulary":
        """Load a parsed `tokenizers` file, rejecting unsupported options that would change the token ids."""
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        unsupported_options = [
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        remapped_bytes = sorted(set(range(_N_BYTES)).difference(_VISIBLE_BYTES))
        to_bytes = {_N_BYTES + index: byte for index, byte in enumerate(remapped_bytes)}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids={
                token.translate(to_bytes): token_id
                for token, token_id in model["vocab"].items()
            },
            merges=[
                (left.translate(to_bytes), right.translate(to_bytes))
                for left, right in pairs
            ],
            special_ids={token["content"]: token["id"] for token in added},
            character_classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as an empty string."""
        texts = texts.fill_null("")
        batch_ids = (
            counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _BATCH_BYTES
        )
        bounds = pairwise([*np.flatnonzero(run_start_mask(batch_ids)), len(texts)])
        return pa.concat_arrays(
            [self.encoder.encode(texts[start:end].to_pylist()) for start, end in bounds]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, counts = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(to_lists(token_bytes, counts), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def encoder(self) -> "PrefixEncoder":
        """The encoder, built once per worker and cached on the broadcast value."""
        return PrefixEncoder(self)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for null and unknown ids."""
        bytes_by_id = {
            token_id: token.encode("latin-1") for token, token_id in self.ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )


class PrefixEncoder:
    """Encodes batches of texts. Tokens are indexed by rank: single bytes first, then merged tokens in merge order."""

    def __init__(self, vocabulary: Vocabulary):
        self._parts: list[tuple[int, int]] = [(byte, byte) for byte in range(_N_BYTES)]
        self._merged: dict[tuple[int, int], int] = {}
        ranks = self._rank_tokens(vocabulary.merges)
        self._ids = [vocabulary.ids[token] for token in ranks]
        self._lengths = [len(token) for token in ranks]
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, len(ranks))), _REMEMBERED_PAIRS
        )

        self._vocabulary = vocabulary
        self._special_ids = {
            token.encode(): token_id
            for token, token_id in vocabulary.special_ids.items()
        }
        self._encoded = _BoundedCache(
            self._encode_word,
            _REMEMBERED_WORDS,
            lambda word: len(word) <= _MAX_CACHED_WORD_LENGTH,
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        words, counts = split_words(
            texts, self._vocabulary.character_classes, self._vocabulary.special_ids
        )
        words = words.dictionary_encode()
        encoded_words = map(
            self._encoded.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
        )
        packed = pa.array(list(encoded_words), pa.large_binary()).take(words.indices)
        lengths = (
            np.diff(
                counts_to_offsets(pc.binary_length(packed).to_numpy())[
                    counts_to_offsets(counts)
                ]
            )
            // 4
        )
        return to_lists(
            np.frombuffer(packed.buffers()[2], np.int32, lengths.sum()), lengths
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Return the token ids of a word, packed as 32-bit integers."""
        if word in self._special_ids:
            return array("i", [self._special_ids[word]]).tobytes()
        last_tokens = self._last_tokens(word.decode("latin-1"))
        ids, end = array("i"), len(last_tokens) - 1
        while end >= 0:
            ids.append(self._ids[last_tokens[end]])
            end -= self._lengths[last_tokens[end]]
        ids.reverse()
        return ids.tobytes()

    def _last_tokens(self, word: str) -> list[int]:
        """Return the rank of the last token in the encoding of each prefix of `word`."""
        last_tokens: list[int] = []
        lengths = self._lengths
        n_tokens = len(self._lengths)
        compatible = self._compatible
        next_end = 0
        for end, token in self._automaton.iter(word):
            if end == next_end:
                prev_end = end - lengths[token]
                if prev_end < 0 or compatible[last_tokens[prev_end] * n_tokens + token]:
                    last_tokens.append(token)
                    next_end += 1
        return last_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as those same two tokens.

        Undoes their merges in reverse order, checking at each step that the pair at the boundary has no merge
        that would have been applied earlier. For merges of equal rank, the leftmost is applied first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < _N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _rank_tokens(self, merges: Iterable[tuple[str, str]]) -> dict[str, int]:
        """Record the reachable merges and return the rank of every token that BPE can produce."""
        ranks = {chr(byte): byte for byte in range(_N_BYTES)}
        unresolved_merges = []
        for left, right in merges:
            if left not in ranks or right not in ranks:
                unresolved_merges.append((left, right))
            elif self._stay_apart(*(parts := (ranks[left], ranks[right]))):
                ranks[left + right] = self._merged[parts] = len(self._parts)
                self._parts.append(parts)
        if any(left in ranks and right in ranks for left, right in unresolved_merges):
            raise ValueError("a merge must come after those that make its two parts")
        return ranks


class _BoundedCache(dict):
    """Memoizes a function. Evicts the newest half of the entries when full, as frequent keys tend to appear early."""

    def __init__(
        self,
        compute: Callable,
        capacity: int,
        should_cache: Callable = lambda key: True,
    ):
        self._compute = compute
        self._capacity = capacity
        self._is_worth_keeping = should_cache

    def __missing__(self, key):
        if len(self) >= self._capacity:
            while len(self) > self._capacity // 2:
                self.popitem()
        value = self._compute(key)
        if self._is_worth_keeping(key):
            self[key] = value
        return value
