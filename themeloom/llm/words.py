"""Word tokenization and shingling for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from themeloom.llm.arrays import (
    from_lists,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix_hashes,
)


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace. `codes` holds the `vocabulary` index of every word, in order."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts; a null text has no words."""
        tokens, n_tokens = from_lists(pc.ascii_split_whitespace(texts))
        encoded = tokens.dictionary_encode()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = np.diff(counts_to_offsets(is_word)[counts_to_offsets(n_tokens)])
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word of every text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_segment_ids(self.counts)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending signed 64-bit hashes, and the shingle count per text.

    A shingle is `width` consecutive words after ASCII lowercasing. A text with fewer words yields one shingle, and a
    text without words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text to complete a short text's only shingle and keep shingles from spanning two texts.
    starts = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    multipliers = mix_hashes(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = sum(
        padded[i : i + starts[-1]] * multiplier
        for i, multiplier in enumerate(multipliers)
    )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix_hashes(sums[concat_ranges(starts[:-1], counts)]).view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, counts_to_segment_ids(counts))
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])
