"""Exact Jaccard similarity join of two blocks of sets, using relations between sets to skip work.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017). All sets
use the same global token order, rarest first. If the first common token of two sets comes late in that order, too
few tokens remain for them to reach the threshold.

- Index-level skipping: each token's posting list is split into blocks by set size, each sorted by token position, so
  a probe skips some blocks entirely and the tails of the rest.
- Answer-level skipping: a set that is very similar to an earlier one does not probe the index. Its overlaps are
  computed incrementally from the earlier set's, using the few tokens in which the two differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from themeloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

# Minimum similarity to a pivot for a set's matches to be derived from the pivot's.
RELATED_THRESHOLD = 0.7
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TokenSets:
    """Token sets with full sizes in `sizes`. `tokens` stores only the trailing tokens, which other sets share."""

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    def tokens_of(self, set_id: int) -> np.ndarray:
        """Return the stored tokens of one set, rarest first."""
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]


def find_similar_sets(
    sets: TokenSets, n_probes: int, first_indexed: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (probe, matches, overlaps) for the first `n_probes` sets, matching later sets from `first_indexed` on."""
    vocabulary, codes = np.unique(sets.tokens, return_inverse=True)
    sets = TokenSets(sets.sizes, sets.offsets, codes)
    index = _SkipIndex(sets, first_indexed, len(vocabulary))
    for pivot, related_probes, min_similarity in _group_probes_by_pivot(
        index, n_probes
    ):
        # Jaccard distance is a metric, so any match of a related probe is at least this similar to the pivot.
        relaxed_threshold = max(float(threshold) + min_similarity - 1, 0)
        candidates = index.candidates(pivot, relaxed_threshold)
        candidates = candidates[candidates > pivot]
        overlaps = index.overlaps(pivot, candidates)
        has_min_overlap = overlaps >= _min_required_overlap(
            sets.sizes[pivot] + sets.sizes[candidates], relaxed_threshold
        )
        candidates = candidates[has_min_overlap]
        overlaps = overlaps[has_min_overlap]
        for probe in (pivot, *related_probes) if len(candidates) else ():
            probe_overlaps = (
                overlaps
                if probe == pivot
                else overlaps + index.overlap_changes(pivot, probe)[candidates]
            )
            union_sizes = sets.sizes[probe] + sets.sizes[candidates] - probe_overlaps
            is_match = (candidates > probe) & (
                probe_overlaps * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            if is_match.any():
                yield probe, candidates[is_match], probe_overlaps[is_match]


def _group_probes_by_pivot(
    index: "_SkipIndex", n_probes: int
) -> Iterator[tuple[int, range, float]]:
    """Group consecutive probes, yielding (pivot, related probes after it, their minimum similarity to the pivot)."""
    sizes = index.sets.sizes
    pivot = 0
    min_similarity = 1.0
    for probe in range(1, n_probes):
        overlap = len(index.sets.tokens_of(probe)) - len(index.difference(probe, pivot))
        similarity = overlap / (sizes[pivot] + sizes[probe] - overlap)
        if similarity >= RELATED_THRESHOLD:
            min_similarity = min(min_similarity, similarity)
        else:
            yield pivot, range(pivot + 1, probe), min_similarity
            pivot, min_similarity = probe, 1.0
    yield pivot, range(pivot + 1, n_probes), min_similarity


def _min_required_overlap(size_sums: np.ndarray, threshold: float) -> np.ndarray:
    return np.ceil(
        size_sums * threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    ).astype(np.int64)


class _SkipIndex:
    """An inverted index over the sets from `first` on, with postings sorted by token, set size and position."""

    def __init__(self, sets: TokenSets, first: int, n_tokens: int):
        self.sets, self._first = sets, first
        self._is_marked = np.zeros(n_tokens, bool)
        start = sets.offsets[first]
        set_ids = counts_to_segment_ids(np.diff(sets.offsets[first:])) + first
        tokens = sets.tokens[start:]
        sizes = sets.sizes[set_ids]
        positions = sizes - (
            sets.offsets[set_ids + 1] - np.arange(start, len(sets.tokens))
        )
        order = np.lexsort((positions, sizes, tokens))
        tokens = tokens[order]
        sizes = sizes[order]
        self._owners = set_ids[order]

        is_block_start = run_start_mask(tokens, sizes)
        self._list_offsets = counts_to_offsets(np.bincount(tokens, minlength=n_tokens))
        self._first_blocks = counts_to_offsets(
            np.bincount(tokens[is_block_start], minlength=n_tokens)
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[is_block_start]
        self._block_positions = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

    def candidates(self, probe: int, threshold: float) -> np.ndarray:
        """Return the indexed sets that share a token with `probe` early enough in both sets to reach `threshold`."""
        if threshold <= _ROUNDING_TOLERANCE:
            return np.arange(self._first, len(self.sets.sizes))
        tokens = self.sets.tokens_of(probe)
        size = self.sets.sizes[probe]
        n_remaining = np.arange(len(tokens), 0, -1)
        in_prefix = n_remaining >= threshold * size - _ROUNDING_TOLERANCE
        prefix = tokens[in_prefix]
        n_blocks = self._first_blocks[prefix + 1] - self._first_blocks[prefix]
        blocks = concat_ranges(self._first_blocks[prefix], n_blocks)
        min_overlaps = _min_required_overlap(
            size + self._block_sizes[blocks], threshold
        )
        last_positions = self._block_sizes[blocks] - min_overlaps
        can_match = (last_positions >= 0) & (
            min_overlaps <= np.repeat(n_remaining[in_prefix], n_blocks)
        )
        starts = self._block_starts[blocks[can_match]]
        stops = np.searchsorted(
            self._block_positions,
            blocks[can_match] << 32 | last_positions[can_match],
            "right",
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops - starts)])
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count the tokens that `probe` shares with each candidate."""
        starts = self.sets.offsets[candidates]
        counts = np.diff(self.sets.offsets)[candidates]
        is_shared = self._is_in(self.sets.tokens[concat_ranges(starts, counts)], probe)
        return np.add.reduceat(
            is_shared, counts_to_offsets(counts)[:-1], dtype=np.int64
        )

    def overlap_changes(self, pivot: int, probe: int) -> np.ndarray:
        """Return each set's overlap with `probe` minus its overlap with `pivot`."""
        return self._hits(self.difference(probe, pivot)) - self._hits(
            self.difference(pivot, probe)
        )

    def difference(self, left: int, right: int) -> np.ndarray:
        """Return the stored tokens of set `left` that are not in set `right`."""
        tokens = self.sets.tokens_of(left)
        return tokens[~self._is_in(tokens, right)]

    def _is_in(self, tokens: np.ndarray, set_id: int) -> np.ndarray:
        members = self.sets.tokens_of(set_id)
        self._is_marked[members] = True
        is_member = self._is_marked[tokens]
        self._is_marked[members] = False
        return is_member

    def _hits(self, tokens: np.ndarray) -> np.ndarray:
        starts = self._list_offsets[tokens]
        postings = concat_ranges(starts, self._list_offsets[tokens + 1] - starts)
        return np.bincount(self._owners[postings], minlength=len(self.sets.sizes))
