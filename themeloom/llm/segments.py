"""Split texts into segments so that identical windows share a key, and find duplicate windows among segments.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Identical windows therefore
have the same anchor at the same offset. A *segment* is a run of consecutive windows that share an anchor. Every
window belongs to exactly one segment, and can only be repeated in a segment with the same anchor.

A longer window belongs to the same segment as its prefix window, so one suffix array serves all window sizes.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from themeloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    run_start_mask,
    to_lists,
)
from themeloom.llm.collection_bwt import END_MARKER, build_suffix_array

SEGMENT_SCHEMA = "segment BINARY, anchor BIGINT, anchor_at BIGINT, n_windows BIGINT, length BIGINT, starts ARRAY<BIGINT>"
_WINDOWS_PER_BATCH = 1 << 16
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_WORD_BYTES = 8


def split_into_segments(
    texts: Sequence[bytes], window: int, choices: int, look_ahead: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of `texts`, one batch per chunk. Each window has `choices` candidate anchor positions.

    Each row has the text's index (`row`) followed by the `SEGMENT_SCHEMA` columns. A segment is identified by its
    digest, and `starts` lists the text offsets of its occurrences in the chunk. To support longer windows, a segment
    includes up to `look_ahead` bytes after its last window.
    """
    buffer = b"".join(texts)
    bounds = counts_to_offsets(np.array([*map(len, texts)]))
    anchor_length = window - choices + 1
    for base in range(0, len(buffer) - window + 1, _WINDOWS_PER_BATCH):
        chunk = np.frombuffer(buffer, np.uint8)[
            base : base + _WINDOWS_PER_BATCH + window - 1
        ]
        hashes = _sliding_window_reduce(
            chunk.astype(np.uint32), anchor_length, _combine_hashes
        )
        minimizers = _sliding_window_reduce(
            hashes.astype(np.int64) << 31 | np.arange(len(hashes)), choices, np.minimum
        )
        # Also split after each text's last window, and drop the segments that cross a text boundary.
        is_start = run_start_mask(minimizers)
        split_points = np.concatenate([bounds, bounds - window + 1]) - base
        is_start[
            split_points[(split_points >= 0) & (split_points < len(minimizers))]
        ] = True
        starts = base + np.flatnonzero(is_start)
        rows = np.searchsorted(bounds, starts, "right") - 1
        n_windows = np.diff(starts, append=base + len(minimizers))
        rows, starts, n_windows = np.stack([rows, starts, n_windows])[
            :, starts + window <= bounds[rows + 1]
        ]

        stops = np.minimum(
            starts + n_windows + window - 1 + look_ahead, bounds[rows + 1]
        )
        extents = zip(starts.tolist(), stops.tolist(), n_windows.tolist())
        digests = pa.array(
            [
                xxh3_128_digest(buffer[start:stop], count)
                for start, stop, count in extents
            ],
            pa.binary(),
        )
        codes = digests.dictionary_encode().indices.to_numpy()
        order = np.lexsort((codes, rows))
        group_starts = np.flatnonzero(run_start_mask(rows[order], codes[order]))
        first_indices = order[group_starts]
        start_lists = to_lists(
            (starts - bounds[rows])[order], np.diff(group_starts, append=len(order))
        )
        rows = rows[first_indices]
        starts = starts[first_indices]
        stops = stops[first_indices]
        anchor_offsets = base + (minimizers[starts - base] & 0x7FFFFFFF)
        anchors = np.array(
            [
                xxh3_64_intdigest(buffer[pos : pos + anchor_length]) >> 1
                for pos in anchor_offsets.tolist()
            ],
            int,
        )
        columns = [
            rows,
            digests.take(first_indices),
            anchors,
            anchor_offsets - starts,
            n_windows[first_indices],
            stops - starts,
            start_lists,
        ]
        yield pa.record_batch(
            columns,
            ["row", "segment", "anchor", "anchor_at", "n_windows", "length", "starts"],
        )


class SegmentSuffixArray:
    """A suffix array over distinct segments, for windows of at least `min_window` bytes.

    Bytes are packed into multi-byte symbols, with anchors aligned to symbol boundaries so that identical windows are
    split the same way. Symbol width grows with the window size, which keeps construction to about 30 passes.
    """

    def __init__(
        self,
        contents: Sequence[bytes],
        anchor_offsets: np.ndarray,
        n_windows: np.ndarray,
        min_window: int,
        work_dir: str,
    ):
        self._width = width = _WORD_BYTES * max(min_window // 100, 1)
        self._lengths = np.array([*map(len, contents)])
        self._n_windows = n_windows
        left_pads = -anchor_offsets % width
        n_symbols = -(-(left_pads + self._lengths) // width) + 1
        layouts = zip(contents, left_pads.tolist(), (n_symbols * width).tolist())
        padded = b"".join(
            (bytes(left_pad) + content).ljust(size, b"\0")
            for content, left_pad, size in layouts
        )
        self._words = np.frombuffer(padded, np.uint64).reshape(-1, width // _WORD_BYTES)
        symbol_bytes = pa.Array.from_buffers(
            pa.binary(width), len(self._words), [None, pa.py_buffer(padded)]
        )
        symbols = symbol_bytes.dictionary_encode().indices.to_numpy() + 1
        symbol_offsets = counts_to_offsets(n_symbols)
        symbols[symbol_offsets[1:] - 1] = END_MARKER
        self._suffixes, self._lcp = build_suffix_array(symbols, work_dir)
        self._segments = counts_to_segment_ids(n_symbols)[self._suffixes]
        self._offsets = (
            self._suffixes - symbol_offsets[self._segments]
        ) * width - left_pads[self._segments]

    def repeated_windows(
        self, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the runs of windows of the given size that occur more than once, as (segment, first, last) arrays.

        A window consists of a partial symbol, some full symbols, and another partial symbol. Suffixes that share the
        full symbols are adjacent in the suffix array, so only their two partial symbols need to be compared.
        """
        suffixes = self._suffixes
        segments = self._segments
        offsets = self._offsets
        width = self._width
        n_windows = np.clip(self._lengths - window + 1, 0, self._n_windows)
        window_offsets = counts_to_offsets(n_windows + 1)
        is_repeated = np.zeros(window_offsets[-1], bool)
        limits = n_windows[segments]
        for n_leading in range(width):
            n_full_symbols, n_trailing = divmod(window - n_leading, width)
            is_interval_start = self._lcp < n_full_symbols
            is_singleton = is_interval_start & np.roll(is_interval_start, -1)
            rows = np.flatnonzero(
                ~is_singleton & (offsets >= n_leading) & (offsets - n_leading < limits)
            )
            leading = self._bytes_of(suffixes[rows] - 1, width - n_leading, width)
            trailing = self._bytes_of(suffixes[rows] + n_full_symbols, 0, n_trailing)
            rows = rows[
                _find_duplicate_indices(
                    np.cumsum(is_interval_start)[rows], *leading, *trailing
                )
            ]
            is_repeated[window_offsets[segments[rows]] + offsets[rows] - n_leading] = (
                True
            )

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_ids = np.searchsorted(window_offsets, starts, "right") - 1
        return (
            segment_ids,
            starts - window_offsets[segment_ids],
            stops - 1 - window_offsets[segment_ids],
        )

    def _bytes_of(self, indices: np.ndarray, start: int, stop: int) -> list[np.ndarray]:
        """Return bytes [start, stop) of the symbols at `indices`, as one bitmasked array per 64-bit word in range."""
        masks = np.frombuffer(
            (bytes(start) + b"\xff" * (stop - start)).ljust(self._width, b"\0"),
            np.uint64,
        )
        return [
            self._words[indices, word] & mask for word, mask in enumerate(masks) if mask
        ]


def _find_duplicate_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the indices of the elements that match another element on all `keys`."""
    order = np.lexsort(keys[::-1])
    is_run_start = run_start_mask(*(key[order] for key in keys))
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining ranges that double in length on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO_32
    return (mixed ^ (mixed >> 15)) + right
