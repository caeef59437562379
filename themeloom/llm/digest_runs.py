"""Build, merge and range-partition sorted runs of text digests.

A run has one entry per distinct text, sorted by ascending `key`. The key is a short hash that only makes candidate
duplicates adjacent. Two entries are merged only if their SHA-256 digests and lengths also match.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from themeloom.llm.arrays import run_start_mask

ENTRY_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("sha256", np.uint64, 4),
        ("n_bytes", np.int64),
        ("lacks_id", np.bool_),
        ("doc_id", np.int64),
        ("row_no", np.int64),
        ("copies", np.int64),
    ]
)
KEY_BITS = 64
_TIE_BREAK_FIELDS = ("lacks_id", "doc_id", "row_no")


def sorted_run(entries: np.ndarray) -> np.ndarray:
    """Build a run by sorting the entries by key and deduplicating them."""
    return _deduplicate_entries(entries[np.argsort(entries["key"])])


def merge_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge runs into one deduplicated run. Pairwise merges use only keys and indices; entries are reordered once."""
    entries = np.concatenate(runs)
    keys = np.ascontiguousarray(entries["key"])
    queue = np.split(
        np.arange(len(entries)),
        np.cumsum([len(run) for run in runs[:-1]], dtype=np.int64),
    )
    while len(queue) > 1:
        left, right, *remaining = queue
        queue = [
            *remaining,
            np.insert(left, np.searchsorted(keys[left], keys[right]), right),
        ]
    return _deduplicate_entries(entries[queue[0]])


def split_run(
    run: np.ndarray, n_prefix_bits: int, n_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition a run whose keys share their first `n_prefix_bits` bits by the value of the next `n_bits`."""
    bucket_ids = run["key"] >> np.uint64(KEY_BITS - n_prefix_bits - n_bits) & np.uint64(
        (1 << n_bits) - 1
    )
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    return zip(bucket_ids[starts].tolist(), np.split(run, starts[1:]))


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Keep each text's first entry in tie-break order and sum its `copies`. The input must be sorted by key."""
    is_group_start = run_start_mask(*_dedup_keys(entries))
    if is_group_start.sum() > run_start_mask(entries["key"]).sum():
        # Hash collision: different texts share a key, so duplicates may not be adjacent yet.
        entries = entries[np.lexsort(_dedup_keys(entries)[::-1])]
        is_group_start = run_start_mask(*_dedup_keys(entries))
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_first = np.ones(len(entries), bool)
    for field in _TIE_BREAK_FIELDS:
        values = np.where(is_first, entries[field], np.iinfo(np.int64).max)
        is_first &= values == np.minimum.reduceat(values, starts)[group_ids]
    deduplicated = entries[is_first]
    deduplicated["copies"] = np.add.reduceat(entries["copies"], starts)
    return deduplicated


def _dedup_keys(entries: np.ndarray) -> list[np.ndarray]:
    return [entries["key"], entries["n_bytes"], *entries["sha256"].T]
