"""Compute shingle document frequencies over distinct texts, and find the shingles each text shares with others.

Distinct texts are partitioned into *packs* and the hash range into *buckets*, both of bounded size. Each pack sends
arrays of its distinct shingles and their counts to the buckets, which reply with those that occur more than once.

The fan-out of each pack and bucket is bounded. Larger inputs are routed through multiple levels of buckets with
progressively narrower hash ranges, each of which aggregates its input. A shingle therefore costs about twelve
bytes of shuffle per level, and even one that appears in every text reaches a bucket only once per sender.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64
from xxhash import xxh3_128_digest

from themeloom.llm.arrays import (
    from_lists,
    counts_to_offsets,
    counts_to_segment_ids,
    run_start_mask,
    to_lists,
)
from themeloom.llm.frames import digest, stored, materialize_with_cleanup, text_or_empty
from themeloom.llm.words import compute_shingle_sets
from themeloom.scaling.runtime import get_shuffle_partitions

_BYTES_PER_PACK = 2 << 20
_BUCKETS_PER_TASK = 16
_MOST_RECEIVERS = 2048
_REQUEST_SCHEMA = "bucket INT, sender INT, shingles ARRAY<BIGINT>, counts ARRAY<{}>"
_REPLY_SCHEMA = "sender INT, shingles ARRAY<BIGINT>, counts ARRAY<BIGINT>"


def find_shared_shingles(
    docs: DataFrame, n_bytes: int, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return (text_key, item, size, tokens, commonness) for each distinct text in `docs`, whose size is `n_bytes`.

    `item` is the digest of the text's shingle set, or null if the set is empty. `tokens` lists the shingles shared
    with other texts, rarest first, and is empty if they make up less than `min_shared_ratio` of the set.
    `commonness` is the sum of their counts divided by the set size; among edited copies, the original scores highest.
    """
    n_packs = max(
        n_bytes // _BYTES_PER_PACK + 1, get_shuffle_partitions(docs.sparkSession)
    )
    network = _Network.of(
        n_packs,
        n_tasks=max(
            n_packs // _BUCKETS_PER_TASK, get_shuffle_partitions(docs.sparkSession)
        ),
    )
    pack_id = pmod(xxhash64(text_or_empty()), lit(n_packs)).cast("int")
    packed = _deduplicate_within_partitions(
        docs.select(pack_id.alias("pack"), text_or_empty().alias("text"))
    )
    texts = stored(
        _deduplicate_within_partitions(
            network.dealt(packed, "pack").sortWithinPartitions("pack")
        )
    )
    frequencies = materialize_with_cleanup(lambda: network.frequencies(texts, width))

    def rank_shingles(rows: pa.Table, replies: pa.Table) -> pa.Table:
        shingles, sizes = compute_shingle_sets(rows["text"].combine_chunks(), width)
        offsets = counts_to_offsets(sizes)
        digests = [
            xxh3_128_digest(shingles[start:end]) if end > start else None
            for start, end in pairwise(offsets)
        ]
        counts = _lookup_counts(shingles, replies)
        n_shared = np.diff(counts_to_offsets(counts > 1)[offsets])
        n_shared *= (
            n_shared * min_shared_ratio.denominator
            >= sizes * min_shared_ratio.numerator
        )
        token_indices = np.flatnonzero((counts > 1) & np.repeat(n_shared > 0, sizes))
        counts = counts[token_indices]
        text_ids = counts_to_segment_ids(n_shared)
        # The sort is stable, so shingles with equal counts stay in hash order.
        tokens = to_lists(
            shingles[token_indices[np.lexsort((counts, text_ids))]], n_shared
        )
        commonness = np.bincount(text_ids, counts, len(sizes)) / np.maximum(sizes, 1)
        columns = [
            rows["text_key"],
            pa.array(digests, pa.binary()),
            sizes,
            tokens,
            commonness,
        ]
        return pa.table(columns, ["text_key", "item", "size", "tokens", "commonness"])

    keyed = texts.withColumn("text_key", digest(col("text")))
    cogrouped = network.grouped(keyed, "pack").cogroup(
        network.grouped(frequencies, "sender")
    )
    schema = "text_key BINARY, item BINARY, size BIGINT, tokens ARRAY<BIGINT>, commonness DOUBLE"
    return cogrouped.applyInArrow(rank_shingles, schema)


@dataclass(frozen=True)
class _Network:
    """A butterfly shuffle network with `n_levels` of buckets. Buckets and packs are numbered in base `fan_out`.

    Each level routes a shingle by replacing one more digit of the sender's id with a digit derived from its hash.
    """

    fan_out: int
    n_levels: int
    n_tasks: int

    @classmethod
    def of(cls, n_packs: int, n_tasks: int) -> "_Network":
        """Build a network with the fewest levels needed for `n_packs`."""
        n_levels = next(
            levels for levels in count(1) if _MOST_RECEIVERS**levels >= n_packs
        )
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**n_levels >= n_packs),
            n_levels,
            n_tasks,
        )

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign packs or buckets round-robin to `n_tasks` partitions; hash partitioning would cause skew."""
        return rows.repartitionById(self.n_tasks, key)

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Repartition and group rows by pack or bucket id."""
        return self.dealt(rows, key).groupBy(key)

    def frequencies(self, texts: DataFrame, width: int) -> DataFrame:
        """Return (sender, shingles, counts) rows with the corpus counts of each pack's shingles, where above 1."""

        def count_shingles_per_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pack_ids = batch["pack"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(run_start_mask(pack_ids)), len(pack_ids)]
                ):
                    shingles, counts = np.unique(
                        compute_shingle_sets(batch["text"][start:end], width)[0],
                        return_counts=True,
                    )
                    yield self._requests(
                        0, pack_ids[start], shingles, counts.astype(np.int32)
                    )

        return self._replies(
            0, texts.mapInArrow(count_shingles_per_pack, _REQUEST_SCHEMA.format("INT"))
        )

    def _requests(
        self, level: int, sender: int, shingles: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Split one sender's shingles, sorted ascending, into one request per destination bucket at `level`."""
        stride = self.fan_out ** (self.n_levels - 1 - level)
        leaf_width = 2**62 // self.fan_out**self.n_levels + 1
        digits, lengths = np.unique(
            ((shingles >> 2) + 2**61) // leaf_width // stride % self.fan_out,
            return_counts=True,
        )
        buckets = (sender + (digits - sender // stride % self.fan_out) * stride).astype(
            np.int32
        )
        columns = [
            buckets,
            np.full_like(buckets, sender),
            to_lists(shingles, lengths),
            to_lists(counts, lengths),
        ]
        return pa.record_batch(columns, ["bucket", "sender", "shingles", "counts"])

    def _replies(self, level: int, requests: DataFrame) -> DataFrame:
        """Compute the replies for `level`. The last level uses its own sums; earlier levels query the next one."""

        def aggregate_and_reply(bucket_requests: pa.Table) -> pa.Table:
            _, sums, indices = _sum_shingle_counts(bucket_requests)
            return _build_replies(bucket_requests, sums[indices])

        def aggregate_and_forward(bucket_requests: pa.Table) -> pa.Table:
            shingles, sums, _ = _sum_shingle_counts(bucket_requests)
            order = np.argsort(shingles)
            return pa.table(
                self._requests(
                    level + 1,
                    bucket_requests["bucket"][0].as_py(),
                    shingles[order],
                    sums[order],
                )
            )

        def relay_replies(bucket_requests: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(
                bucket_requests,
                _lookup_counts(from_lists(bucket_requests["shingles"])[0], replies),
            )

        if level == self.n_levels - 1:
            return self.grouped(requests, "bucket").applyInArrow(
                aggregate_and_reply, _REPLY_SCHEMA
            )
        requests = stored(requests)
        forwarded = self.grouped(requests, "bucket").applyInArrow(
            aggregate_and_forward, _REQUEST_SCHEMA.format("BIGINT")
        )
        replies = self.grouped(
            materialize_with_cleanup(lambda: self._replies(level + 1, forwarded)),
            "sender",
        )
        return (
            self.grouped(requests, "bucket")
            .cogroup(replies)
            .applyInArrow(relay_replies, _REPLY_SCHEMA)
        )


def _deduplicate_within_partitions(texts: DataFrame) -> DataFrame:
    """Drop the texts that a task has already seen, so that a flood of copies is thinned before it is shuffled."""

    def keep_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row_ids, row_ids = {}, count()
        for batch in batches:
            keys = (xxh3_128_digest(text.as_buffer()) for text in batch["text"])
            is_first = [
                first_row_ids.setdefault(key, row_id) == row_id
                for key, row_id in zip(keys, row_ids)
            ]
            yield batch.filter(pa.array(is_first, pa.bool_()))

    return texts.mapInArrow(keep_first_occurrences, texts.schema)


def _sum_shingle_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles in `requests`, their summed counts, and each input shingle's index into both."""
    encoded = from_lists(requests["shingles"])[0].dictionary_encode()
    indices = encoded.indices.to_numpy()
    sums = np.bincount(indices, from_lists(requests["counts"])[0].to_numpy()).astype(
        np.int64
    )
    return encoded.dictionary.to_numpy(), sums, indices


def _build_replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    """Build one reply per request with the shingles whose total exceeds 1, omitting empty replies."""
    shingles, lengths = from_lists(requests["shingles"])
    is_shared = totals > 1
    n_shared = np.diff(counts_to_offsets(is_shared)[counts_to_offsets(lengths)])
    list_columns = to_lists(shingles.filter(is_shared), n_shared), to_lists(
        totals[is_shared], n_shared
    )
    return pa.table(
        [requests["sender"], *list_columns], ["sender", "shingles", "counts"]
    ).filter(n_shared > 0)


def _lookup_counts(shingles: np.ndarray | pa.Array, replies: pa.Table) -> np.ndarray:
    """Look up each shingle's corpus count, defaulting to 1 if it is missing from `replies`."""
    indices = (
        pc.index_in(shingles, from_lists(replies["shingles"])[0])
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(from_lists(replies["counts"])[0].to_numpy(), 1)[indices]
