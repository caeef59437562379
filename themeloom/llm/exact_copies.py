"""Find exact duplicate documents with a tree merge of sorted runs of text digests.

Each partition starts as one *node* holding a sorted run. In each round, nodes whose ids differ only in a few bits
exchange runs: each receives one slice of their key range from every peer, merges those slices, and keeps the
minimum id per text (see `digest_runs`). Each key range is therefore reduced along its own binomial tree, rooted
at a different node (recursive halving; Thakur, Rabenseifner and Gropp, 2005).

A node's key range shrinks at the rate its peer count grows, so it never holds much more data than it started with.
A node receives one entry per text per peer regardless of the duplicate count, and the texts are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, isnull, regexp_replace, sha2

from themeloom.llm.digest_runs import (
    ENTRY_DTYPE,
    KEY_BITS,
    merge_sorted_runs,
    sorted_run,
    split_run,
)
from themeloom.llm.frames import attach, stored, unique_column_names, text_or_empty
from themeloom.llm.workers import prepare_workers
from themeloom.scaling.runtime import get_shuffle_partitions
from themeloom.scaling.skew import HotKeys, hot_key_rows, get_max_slices

# DuckDB SQL equivalent of `ExactDeduplicator.groups`, assuming unique ids.
EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""

# Matches any whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"\s{2,}+|[\t-\r]"
_RUNS_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.binary()})
# monotonically_increasing_id() stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33


def normalize_text(column: str = "text") -> Column:
    """Collapse consecutive ASCII whitespace to a single space, without trimming. Null becomes an empty string."""
    return regexp_replace(text_or_empty(column), _IRREGULAR_SPACE, " ")


@dataclass(frozen=True)
class ExactDeduplicator:
    """Groups documents whose texts are equal after `normalize_text`. The settings do not affect the result.

    Each round merges the runs of 2 ** `levels_per_round` nodes, and there are enough nodes for each to hold about
    `node_rows` entries. `key_bits` is the width of the hash used as the sort key.
    """

    levels_per_round: int = 3
    node_rows: int = 500_000
    key_bits: int = KEY_BITS

    def __post_init__(self) -> None:
        if (
            min(self.levels_per_round, self.node_rows, self.key_bits) < 1
            or self.key_bits > KEY_BITS
        ):
            raise ValueError(
                f"the settings must be positive, and a key has at most {KEY_BITS} bits"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row (doc_id, keep_id, group_size, kept, text_sha256) per row of `docs`.

        The row with the minimum id in each group is kept, with null ids ordered last. If rows tie on both id and
        text, exactly one is kept. Null texts are treated as empty, and texts are hashed in full regardless of
        length. Other columns are ignored, and empty input returns no rows.
        """
        prepare_workers(docs.sparkSession)
        digests = stored(self._digests(docs))
        n_rows, max_row_no = digests.selectExpr(
            "count(*)", "coalesce(max(row_no), 0)"
        ).first()
        duplicates = stored(
            self._copied_texts(
                digests, n_rows, n_partitions=(max_row_no >> _POSITION_BITS) + 1
            )
        )
        return _join_duplicate_groups(digests, n_rows, duplicates).selectExpr(
            "doc_id",
            "IF(group_size IS NULL, doc_id, keep_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(row_no = keep_row_no, true) AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `groups` keeps, preserving the original text and all columns regardless of name."""
        dropped = self.groups(docs).filter("NOT kept").groupBy("text_sha256", "keep_id")
        duplicates = stored(dropped.agg(expr("bool_or(doc_id <=> keep_id) AS is_tied")))
        hash_col, keep_id_col, tied_col = temp_cols = unique_column_names(
            docs, *duplicates.columns
        )
        hashed = docs.withColumn(hash_col, sha2(normalize_text(), 256))
        joined = attach(hashed, [col(hash_col)], duplicates.toDF(*temp_cols))
        deduped = joined.filter(
            isnull(tied_col) | col("doc_id").eqNullSafe(col(keep_id_col))
        )
        if not duplicates.filter("is_tied").isEmpty():
            deduped = deduped.filter(f"{tied_col} IS NOT TRUE").union(
                deduped.filter(tied_col).dropDuplicates([hash_col])
            )
        return deduped.drop(*temp_cols)

    def _digests(self, docs: DataFrame) -> DataFrame:
        """Compute each document's hashes, byte length and row number. Row numbers are stable once materialized."""
        return docs.select(
            col("doc_id").cast("long"), normalize_text().alias("text")
        ).selectExpr(
            "doc_id",
            f"shiftleft(xxhash64(text), {KEY_BITS - self.key_bits}) AS key",
            "unhex(sha2(text, 256)) AS sha256",
            "bigint(octet_length(text)) AS n_bytes",
            "monotonically_increasing_id() AS row_no",
        )

    def _copied_texts(
        self, digests: DataFrame, n_rows: int, n_partitions: int
    ) -> DataFrame:
        """Run the tree merge and return one row for each text that occurs more than once."""
        min_nodes = n_rows // self.node_rows + 1
        rounds = plan_exchange_rounds(
            max(n_partitions, min_nodes), self.levels_per_round
        )
        n_tasks = max(get_shuffle_partitions(digests.sparkSession), min_nodes)

        def group_by_node(runs: DataFrame) -> GroupedData:
            return runs.repartition(n_tasks, "node").groupBy("node")

        # Partitions with more than `node_rows` rows overflow into additional nodes.
        partition = f"shiftright(row_no, {_POSITION_BITS})"
        position = f"row_no % {1 << _POSITION_BITS}"
        node = expr(
            f"({partition} + {position} DIV {self.node_rows} * {n_partitions}) % {rounds[-1].n_reached}"
        )
        runs = rounds[0].start(digests.withColumn("node", node))
        for exchange in rounds[1:]:
            runs = exchange.relay(group_by_node(runs))
        schema = "key BIGINT, sha256 BINARY, n_bytes BIGINT, keep_id BIGINT, keep_row_no BIGINT, group_size BIGINT"
        return group_by_node(runs).applyInArrow(_summarize_duplicates, schema)


@dataclass(frozen=True)
class Exchange:
    """One exchange round, which replaces `n_bits` of the node id, above the low `n_settled`, with the next key bits."""

    n_settled: int
    n_bits: int

    @property
    def n_reached(self) -> int:
        """The number of nodes that have contributed to a run after this round."""
        return 1 << self.n_settled + self.n_bits

    def slices(self, node: int, run: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Split a node's run among its peers, including itself, and yield (destination node, slice) pairs."""
        first_peer = node & ~((1 << self.n_bits) - 1 << self.n_settled)
        for bucket_id, entries in split_run(run, self.n_settled, self.n_bits):
            yield first_peer | bucket_id << self.n_settled, entries

    def start(self, digests: DataFrame) -> DataFrame:
        """Sort the digests into runs locally and tag each slice with its destination node."""

        def sort_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = _digests_to_entries(batch)
                nodes = batch["node"].to_numpy()
                for node in np.unique(nodes).tolist():
                    yield _runs_to_record_batch(
                        self.slices(node, sorted_run(entries[nodes == node]))
                    )

        return digests.mapInArrow(sort_digests, "node BIGINT, run BINARY")

    def relay(self, runs_by_node: GroupedData) -> DataFrame:
        """Merge the runs each node received and tag each slice of the result with its destination node."""

        def merge_runs(received: pa.Table) -> pa.Table:
            return pa.table(
                _runs_to_record_batch(
                    self.slices(
                        received["node"][0].as_py(), _merge_received_runs(received)
                    )
                )
            )

        return runs_by_node.applyInArrow(merge_runs, "node BIGINT, run BINARY")


def plan_exchange_rounds(n_nodes: int, levels_per_round: int) -> list[Exchange]:
    """Plan the rounds needed to co-locate equal keys from `n_nodes` nodes. There is always at least one round."""
    n_levels = max((n_nodes - 1).bit_length(), 1)
    return [
        Exchange(low, high - low)
        for low, high in pairwise([*range(0, n_levels, levels_per_round), n_levels])
    ]


def _join_duplicate_groups(
    digests: DataFrame, n_rows: int, duplicates: DataFrame
) -> DataFrame:
    """Left-join the digests to their duplicate groups, salting hot keys to avoid skewed tasks."""
    spark = digests.sparkSession
    join_keys = ["key", "sha256", "n_bytes"]
    sizes = duplicates.selectExpr("xxhash64(sha256)", "group_size AS count")
    hot_keys = HotKeys.of_counts(
        sizes,
        "sha256",
        fan_out=hot_key_rows(spark) * get_max_slices(spark) // (n_rows + 1),
    )
    if not hot_keys:
        return digests.join(duplicates, join_keys, "left")
    salted = hot_keys.scatter(digests, "salt", by=["row_no"])
    return salted.join(
        hot_keys.replicate(duplicates, "salt"), [*join_keys, "salt"], "left"
    )


def _digests_to_entries(digests: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(len(digests), ENTRY_DTYPE)
    entries["key"] = digests["key"].to_numpy().view(np.uint64)
    entries["sha256"] = np.frombuffer(
        b"".join(digests["sha256"].to_pylist()), np.uint64
    ).reshape(-1, 4)
    entries["lacks_id"] = digests["doc_id"].is_null().to_numpy(zero_copy_only=False)
    for field in ("n_bytes", "doc_id", "row_no"):
        entries[field] = digests[field].fill_null(0).to_numpy()
    return entries


def _runs_to_record_batch(slices: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"node": node, "run": run.tobytes()} for node, run in slices], _RUNS_SCHEMA
    )


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return merge_sorted_runs(
        [np.frombuffer(run, ENTRY_DTYPE) for run in received["run"].to_pylist()]
    )


def _summarize_duplicates(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    duplicates = run[run["copies"] > 1]
    fields = {
        name: np.ascontiguousarray(duplicates[name]) for name in ENTRY_DTYPE.names
    }
    return pa.table(
        {
            "key": fields["key"].view(np.int64),
            "sha256": pa.array(map(np.ndarray.tobytes, fields["sha256"]), pa.binary()),
            "n_bytes": fields["n_bytes"],
            "keep_id": pa.array(fields["doc_id"], mask=fields["lacks_id"]),
            "keep_row_no": fields["row_no"],
            "group_size": fields["copies"],
        }
    )
