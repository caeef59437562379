"""Build the suffix array and longest common prefix (LCP) array of a string collection, column by column.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Pass j inserts the suffix of length j of every string. It scans the previous pass's
file sequentially and writes a new one, recording where the symbols that the next pass prepends occur in the
Burrows-Wheeler transform (BWT). Suffixes are never compared directly.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from themeloom.llm.arrays import counts_to_offsets, run_start_mask

END_MARKER = 0
# One row per suffix in sorted order: its preceding (BWT) symbol, its LCP with the previous row, and its start offset.
_ROW_SCHEMA = pa.schema(
    [("symbol", pa.int32()), ("lcp", pa.int32()), ("suffix", pa.int32())]
)
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_suffix_array(
    symbols: np.ndarray, work_dir: str, block_rows: int = 1 << 16
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of all suffixes in sorted order, and each suffix's LCP with the previous one.

    `symbols` holds the concatenated strings as small positive integers, each terminated by `END_MARKER`. End markers
    sort by position and never match. Intermediate files are written to a temporary directory under `work_dir`.
    """
    ends = np.flatnonzero(symbols == END_MARKER)
    zero_lcp = np.zeros(len(ends), np.int32)
    column = _SuffixColumn(np.arange(len(ends)), ends, zero_lcp, zero_lcp)
    bucket_sizes = np.zeros(symbols.max(initial=END_MARKER) + 1, np.int64)
    with _PassFiles(work_dir, block_rows) as files:
        while len(column.rows):
            # A string's first symbol is preceded by the previous string's end marker, wrapping around at offset 0.
            bwt_symbols = symbols[column.suffixes - 1]
            np.add.at(bucket_sizes, bwt_symbols, 1)
            bucket_sizes[END_MARKER] = len(ends)
            occurrences = _SymbolOccurrences(bwt_symbols, len(bucket_sizes))
            files.replace(
                map(occurrences.note, _merge_column(files.read(), column, bwt_symbols))
            )
            column = occurrences.next_column(
                column, bwt_symbols, counts_to_offsets(bucket_sizes)
            )
        _, lcp, suffixes = map(np.concatenate, zip(*files.read()))
    return suffixes, lcp


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one pass, sorted by row, and their LCPs with the previous and next rows."""

    rows: np.ndarray
    suffixes: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def _merge_column(
    blocks: Iterable[_Block], column: _SuffixColumn, bwt_symbols: np.ndarray
) -> Iterator[_Block]:
    """Merge a column into the stream of existing rows, updating the LCP of each one that directly follows a new row."""
    n_old_before = column.rows - np.arange(len(column.rows))
    precedes_old = np.roll(run_start_mask(n_old_before), -1)
    successors = n_old_before[precedes_old]
    successor_lcp = column.lcp_below[precedes_old]
    n_read = n_inserted = 0
    for symbol, lcp, suffix in blocks:
        in_block = slice(*np.searchsorted(successors, (n_read, n_read + len(lcp))))
        lcp = lcp.copy()
        lcp[successors[in_block] - n_read] = successor_lcp[in_block]

        to_insert = slice(
            n_inserted, np.searchsorted(n_old_before, n_read + len(lcp), "right")
        )
        positions = column.rows[to_insert] - n_read - n_inserted
        is_old = np.ones(len(lcp) + len(positions), bool)
        is_old[positions] = False
        merged = np.empty((3, len(is_old)), np.int32)
        for field, old, new in zip(
            merged,
            (symbol, lcp, suffix),
            (bwt_symbols, column.lcp_above, column.suffixes),
        ):
            field[is_old], field[positions] = old, new[to_insert]
        yield tuple(merged)
        n_read = n_read + len(lcp)
        n_inserted = to_insert.stop


class _SymbolOccurrences:
    """Tracks the rows where given symbols occur in a streamed file, and the minimum LCP between consecutive ones."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._is_wanted = np.zeros(alphabet_size, bool)
        self._is_wanted[symbols] = True
        self._found: list[_Block] = []
        self._n_rows = 0

    def note(self, block: _Block) -> _Block:
        """Record the occurrences in the next block and return the block unchanged."""
        symbol, lcp, _ = block
        is_match = self._is_wanted.take(symbol)
        # Always include the last row to carry the minimum LCP over to the next block.
        is_match[-1] = True
        matches = np.flatnonzero(is_match)
        min_lcp = np.minimum.reduceat(lcp, np.concatenate(([0], matches[:-1] + 1)))
        self._found.append((matches + self._n_rows, symbol[matches], min_lcp))
        self._n_rows += len(symbol)
        return block

    def next_column(
        self, column: _SuffixColumn, bwt_symbols: np.ndarray, bucket_starts: np.ndarray
    ) -> _SuffixColumn:
        """Prepend one symbol to each suffix (LF mapping). Suffixes with the same first symbol keep their order."""
        rows, symbols, min_lcp = map(np.concatenate, zip(*self._found))
        by_symbol = (
            np.sort(symbols.astype(np.int64) << 32 | np.arange(len(rows))) & 0xFFFFFFFF
        )
        is_first = run_start_mask(symbols[by_symbol])
        positions = np.arange(len(rows))
        ranks = positions - np.maximum.accumulate(positions * is_first)
        repeats = np.flatnonzero(~is_first)
        lcp = np.zeros(len(rows) + 1, np.int32)
        lcp[repeats] = 1 + _range_minima(
            min_lcp, by_symbol[repeats - 1] + 1, by_symbol[repeats]
        )

        suffixes = np.full(len(rows), -1)
        can_extend = bwt_symbols != END_MARKER
        suffixes[np.searchsorted(rows, column.rows[can_extend])] = (
            column.suffixes[can_extend] - 1
        )
        new = np.flatnonzero(suffixes[by_symbol] >= 0)
        indices = by_symbol[new]
        return _SuffixColumn(
            bucket_starts[symbols[indices]] + ranks[new],
            suffixes[indices],
            lcp[new],
            lcp[new + 1],
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range using two overlapping power-of-two windows (sparse table)."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts + 1)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        width = 1 << level
        queries = np.flatnonzero(levels == level)
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width + 1]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


class _PassFiles:
    """Stores the latest pass's file in a temporary directory that is deleted on exit."""

    def __init__(self, work_dir: str, block_rows: int):
        # Map Hadoop's s3a and s3n schemes to Arrow's s3 scheme.
        self._files, parent = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", work_dir)
        )
        self._folder = f"{parent}/suffixes-{uuid.uuid4().hex}"
        self._block_rows = block_rows
        self._n_passes = 0

    def __enter__(self) -> "_PassFiles":
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._folder)

    def read(self) -> Iterator[_Block]:
        """Yield the latest pass's rows in blocks, or a single empty block before the first pass."""
        if not self._n_passes:
            yield tuple(np.empty((3, 0), np.int32))
            return
        with self._files.open_input_stream(f"{self._folder}/{self._n_passes}") as file:
            for batch in pa.ipc.open_stream(file):
                yield tuple(field.to_numpy() for field in batch.columns)

    def replace(self, blocks: Iterable[_Block]) -> None:
        """Write the next pass's file, splitting oversized blocks evenly, and delete the previous file."""
        with self._files.open_output_stream(
            f"{self._folder}/{self._n_passes + 1}"
        ) as file:
            with pa.ipc.new_stream(file, _ROW_SCHEMA) as writer:
                for block in blocks:
                    table = pa.table(list(block), schema=_ROW_SCHEMA)
                    writer.write_table(
                        table,
                        math.ceil(
                            len(table) / math.ceil(len(table) / self._block_rows)
                        ),
                    )
        if self._n_passes:
            self._files.delete_file(f"{self._folder}/{self._n_passes}")
        self._n_passes += 1
