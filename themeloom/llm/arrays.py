"""NumPy and Arrow helpers for the kernels that run inside tasks."""

import numpy as np
import pyarrow as pa


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values; the constants are those of the SplitMix64 finaliser."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all the ranges [start, start + count), one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before in any of `keys`."""
    heads = np.zeros(len(keys[0]), dtype=bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Cut `values` into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All values of a list column, and the length of each list; a null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of the same length as the rows of a matrix."""
    return from_lists(lists)[0].to_numpy().reshape(len(lists), -1)
