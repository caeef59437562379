"""Assign rows to shards with weighted rendezvous hashing over a tree of regions and racks.

At each level, every child gets an exponentially distributed score from a hash of the row's key and the child's name,
divided by the weight of its subtree. The lowest score is selected (Weil et al., "CRUSH", 2006). A score does not
depend on the other children, so a weight change moves rows only into or out of the subtrees whose weight changed.

Adding weight to a rack would also move rows onto that rack's existing shards, so a region reserves the positions and
weights of all its shards up front. If a subtree's lowest-scoring shard is still closed, the subtree's score is
increased by the gap to its lowest-scoring open shard. This keeps the proportions of the open shards exact, and
opening a shard moves rows only onto that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    from_json,
    lit,
    log,
    struct,
    transform,
    when,
)

from themeloom.functions.evaluation import literal_array
from themeloom.llm.frames import (
    attach,
    range_offsets,
    stored,
    materialize_with_cleanup,
    uniform,
    unique_column_names,
    with_tie_numbers,
    with_prefix_sum,
)
from themeloom.scaling.skew import get_max_slices


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. If `is_open` is false, it reserves its position but receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True

    @property
    def path(self) -> tuple[str, str, int]:
        """The shard's path in the tree, as (region, rack, number)."""
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. Each open shard receives keys in proportion to its weight."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shards need different numbers")
        if not any(shard.is_open and shard.weight for shard in self.shards) or any(
            s.weight < 0 for s in self.shards
        ):
            raise ValueError(
                "no weight may be negative, and an open shard must have a positive one"
            )

    @classmethod
    def of(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> "ShardTree":
        """Fill racks and regions in order with equal-weight shards, reserving the rest of the last region."""
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            [
                Shard(
                    n,
                    f"region-{n // shards_per_region}",
                    f"rack-{n // shards_per_rack}",
                    is_open=n < n_shards,
                )
                for n in range(
                    math.ceil(n_shards / shards_per_region) * shards_per_region
                )
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Null is hashed like any other key."""
        shards = sorted(
            (shard for shard in self.shards if shard.weight),
            key=lambda shard: shard.path,
        )
        levels = [_TreeLevel(shards, depth) for depth in range(len(shards[0].path))]

        def compute_base_score(child: Column) -> Column:
            return -log(uniform(key, child["name"])) / child["weight"]

        def select_child(depth: int, parent: Column | int) -> Column:
            def score_child(child: Column) -> Column:
                penalty = when(child["is_closed"], math.inf)
                for child_index in levels[depth].partly_open:
                    min_base_score = array_min(
                        transform(
                            levels[depth + 1].children[child_index], compute_base_score
                        )
                    )
                    penalty = penalty.when(
                        child["place"] == child_index,
                        select_child(depth + 1, child_index)["time"] - min_base_score,
                    )
                return struct(
                    (compute_base_score(child) + penalty.otherwise(0.0)).alias("time"),
                    child["place"].alias("place"),
                )

            return array_min(transform(levels[depth].children[parent], score_child))

        node_index = 0
        for depth in range(len(levels)):
            node_index = select_child(depth, node_index)["place"]
        return literal_array([shard.number for shard in shards], "INT")[node_index]


def assign_shards(
    docs: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    order: Sequence[str] = ("text",),
) -> DataFrame:
    """Add each row's `shard`, which depends only on its key, and `slot`, its contiguous 0-based index in the shard.

    Slots are ordered by a hash of the key and the `order` columns, so each shard is shuffled deterministically. Rows
    with the same key, including null, share a shard, and duplicate rows get consecutive slots. Texts are only hashed,
    regardless of length. Existing `shard` and `slot` columns are overwritten, and empty input gives empty output.
    """
    hash_col, count_col, tie_col = unique_column_names(docs, "lot", "n_rows", "number")
    assigned = docs.withColumns(
        {
            hash_col: uniform(col(key), *map(col, order)),
            "shard": tree.shard_of(col(key)),
        }
    )
    slot_offsets = materialize_with_cleanup(
        lambda: _add_slot_offsets(
            assigned.groupBy("shard", hash_col).count().toDF("shard", "lot", "n_rows")
        )
    )
    assigned = attach(
        assigned,
        [col("shard"), col(hash_col)],
        slot_offsets.withColumnRenamed("n_rows", count_col),
    )
    if not slot_offsets.filter("n_rows > 1").isEmpty():
        assigned = with_tie_numbers(
            assigned, tie_col, struct("shard", "slot"), col(count_col) > 1
        )
        assigned = assigned.withColumn("slot", col("slot") + col(tie_col))
    return assigned.drop(hash_col, count_col, tie_col)


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet partitioned as `shard=S/part=P`, with `rows_per_file` consecutive, sorted slots per partition.

    If the input already has a `part` column, it is preserved and the partitions are named `shard_part=P` instead.
    """
    part_col = "part"
    while part_col in map(str.lower, assigned.columns):
        part_col = f"shard_{part_col}"
    partitioned = assigned.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)


def _add_slot_offsets(hash_counts: DataFrame) -> DataFrame:
    """Add the starting `slot` of each (shard, lot, n_rows) group, where `lot` is the hash used as the sort key."""
    hash_counts = stored(hash_counts)
    n_rows = col("n_rows")
    range_keys = [
        col("shard"),
        floor(col("lot") * get_max_slices(hash_counts.sparkSession)),
    ]
    return with_prefix_sum(
        hash_counts,
        "slot",
        range_offsets(hash_counts.select(*range_keys, n_rows)),
        range_keys,
        [col("lot")],
        n_rows,
    )


class _TreeLevel:
    """The nodes at one tree depth, indexed by `place`. `children` is a literal array of them, grouped by parent."""

    def __init__(self, shards: Sequence[Shard], depth: int):
        children_by_parent: dict[tuple, list[dict]] = {}
        self.partly_open: list[int] = []
        for node_index, (path, leaves) in enumerate(
            groupby(shards, lambda shard: shard.path[: depth + 1])
        ):
            weights, open_flags = zip(*((leaf.weight, leaf.is_open) for leaf in leaves))
            child = {
                "name": json.dumps(path),
                "weight": sum(weights),
                "place": node_index,
                "is_closed": not any(open_flags),
            }
            children_by_parent.setdefault(path[:-1], []).append(child)
            if any(open_flags) and not all(open_flags):
                self.partly_open.append(node_index)
        schema = "ARRAY<ARRAY<STRUCT<name: STRING, weight: DOUBLE, place: INT, is_closed: BOOLEAN>>>"
        self.children = from_json(
            lit(json.dumps(list(children_by_parent.values()))), schema
        )
