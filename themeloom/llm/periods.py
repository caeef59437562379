"""Find periodic runs in integer sequences using multi-scale minimizers.

Within a run, two windows one period apart contain the same n-grams, so their minimizers are equal and one period
apart. Each scale covers a narrow range of periods. Its n-gram length equals the longest of them, so within a run an
n-gram recurs after one period and no sooner, and only consecutive equal minimizers need to be paired. Its windows
are short enough that two fit into three of the shortest periods, so every run contains such a pair.

Hashes only generate candidate positions and periods (seeds). Run boundaries come from comparing the actual symbols.
Each scale takes linear time, and the number of scales is logarithmic in the length of the longest repeat.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from themeloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix_hashes,
)

MIN_REPEATS = 3


class Runs(NamedTuple):
    """Runs as parallel arrays, sorted by sequence index (`owners`), start within the sequence, and period."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class Scale(NamedTuple):
    """An inclusive range of periods from `shortest` to `longest`. The n-gram length is also `longest`."""

    shortest: int
    longest: int

    @classmethod
    def after(cls, period: int) -> "Scale":
        """Return the scale that starts at `period` + 1."""
        return cls(period + 1, period + 1 + period // 2)

    @property
    def window(self) -> int:
        """The minimizer window size: the number of n-grams in two of the shortest periods."""
        return 2 * self.shortest - self.longest + 1


def find_runs(
    codes: np.ndarray,
    counts: np.ndarray,
    min_length: int,
    min_repeats: int,
    direct_lags: int,
) -> Runs:
    """Find the runs in sequences of non-negative integers, concatenated in `codes` with lengths `counts`.

    Periods up to `direct_lags` are too short for minimizers to prune any candidates, so they use a direct scan.
    """
    # Unique sentinels before and after each sequence stop comparisons at its boundaries.
    offsets = counts_to_offsets(counts + 1) + 1
    symbols = np.empty(offsets[-1], np.int32)
    symbols[offsets - 1] = -1 - np.arange(len(offsets))
    symbols[concat_ranges(offsets[:-1], counts)] = codes

    candidates = [_find_runs_at_lag(symbols, lag) for lag in range(1, direct_lags + 1)]
    candidates += [
        _extend(symbols, *seeds)
        for seeds in _generate_seeds(symbols, counts, direct_lags)
    ]
    starts, lengths, periods = map(np.concatenate, zip(*candidates))
    run_idx = np.flatnonzero(lengths >= np.maximum(min_length, min_repeats * periods))
    # Multiples of a run's period yield the same span, so deduplicate and keep the smallest period.
    run_idx = run_idx[np.lexsort((periods[run_idx], lengths[run_idx], starts[run_idx]))]
    run_idx = run_idx[run_start_mask(starts[run_idx], lengths[run_idx])]
    seq_ids = np.searchsorted(offsets, starts[run_idx], "right") - 1
    return Runs(
        seq_ids, starts[run_idx] - offsets[seq_ids], lengths[run_idx], periods[run_idx]
    )


def _find_runs_at_lag(
    symbols: np.ndarray, lag: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (start, length, period) of the maximal spans in which symbols `lag` apart are equal."""
    matches = np.flatnonzero(symbols[lag:] == symbols[:-lag])
    start_idx = np.flatnonzero(run_start_mask(matches - np.arange(len(matches))))
    return (
        matches[start_idx],
        np.diff(start_idx, append=len(matches)) + lag,
        np.full(len(start_idx), lag),
    )


def _generate_seeds(
    symbols: np.ndarray, counts: np.ndarray, direct_lags: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield seed positions and periods for each scale, covering every run with a period above `direct_lags`."""
    seq_ids = counts_to_segment_ids(counts + 1)
    positions = np.arange(1, len(symbols))
    ngrams = mix_hashes(symbols[1:].astype(np.uint64))
    ngram_size = 1
    scale = Scale.after(direct_lags)
    has_repeats = np.ones(len(counts), bool)
    while (is_active := has_repeats & (counts >= MIN_REPEATS * scale.shortest)).any():
        keep_mask = is_active[seq_ids]
        seq_ids = seq_ids[keep_mask]
        positions = positions[keep_mask]
        ngrams = ngrams[keep_mask]
        while ngram_size < scale.longest:
            step = min(ngram_size, scale.longest - ngram_size)
            ngrams = mix_hashes(ngrams + np.uint64(ngram_size)) + np.roll(ngrams, -step)
            ngram_size = ngram_size + step

        minimizers = _find_minimizers(ngrams, scale.window)
        minimizers = minimizers[np.argsort(ngrams[minimizers], kind="stable")]
        is_repeat = ~run_start_mask(ngrams[minimizers], seq_ids[minimizers])[1:]
        earlier = minimizers[:-1][is_repeat]
        later = minimizers[1:][is_repeat]
        yield _deduplicate_seeds(positions[earlier], later - earlier, scale)
        # Prune sequences with no repeated minimizer: a longer period would have produced one at this scale too.
        has_repeats = np.bincount(seq_ids[earlier], minlength=len(counts)) > 0
        scale = Scale.after(scale.longest)


def _find_minimizers(ngrams: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct, sorted positions of each sliding window's minimum n-gram. Ties go to the leftmost."""
    position_mask = np.uint64((1 << len(ngrams).bit_length()) - 1)
    minima = ngrams & ~position_mask | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima[run_start_mask(minima)] & position_mask).astype(np.int64)


def _deduplicate_seeds(
    places: np.ndarray, lags: np.ndarray, scale: Scale
) -> tuple[np.ndarray, np.ndarray]:
    """Keep seeds with a lag in `scale`, dropping any whose n-gram overlaps or abuts an earlier one at the same lag."""
    in_scale = np.flatnonzero((lags >= scale.shortest) & (lags <= scale.longest))
    in_scale = in_scale[np.lexsort((places[in_scale], lags[in_scale]))]
    places, lags = places[in_scale], lags[in_scale]
    is_first = run_start_mask(lags) | (np.diff(places, prepend=0) > scale.longest)
    return places[is_first], lags[is_first]


def _extend(
    symbols: np.ndarray, places: np.ndarray, lags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each seed to the maximal span that has its lag as a period, and return (start, length, period)."""
    n_left = _match_lengths(symbols, places - 1, lags, -1)
    n_right = _match_lengths(symbols, places, lags, 1)
    return places - n_left, n_left + n_right + lags, lags


def _match_lengths(
    symbols: np.ndarray, places: np.ndarray, lags: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive symbols from each position that equal the symbol one lag later, in blocks of doubling size."""
    n_matched = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    width = 16
    while len(active):
        block = places[active, None] + direction * (
            n_matched[active, None] + np.arange(width)
        )
        mismatches = symbols.take(block, mode="clip") != symbols.take(
            block + lags[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        n_matched[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, width = active[~has_mismatch], 2 * width
    return n_matched
