"""Compute link counts and connected components over distinct items without materializing the links.

Both similarity joins deduplicate identical rows into one *item*, partition the items into blocks, and compare two
blocks per *tile*. A dense tile has quadratically many links, so it emits only a link count and a union-find root
(`leader`) for each item.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from themeloom.graphs.components import connected_components
from themeloom.llm.frames import attach, stored

TALLY_SCHEMA = "item BINARY, leader BINARY, n_links BIGINT"


class LinkSummary:
    """Summary of one tile: the number of rows linked to each item, and a union-find forest over the items."""

    def __init__(self, items: pa.Array):
        self._items = items
        self._leaders = np.arange(len(items))
        self.n_links = np.zeros(len(items), np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of item indices in `left` and `right`."""
        while len(left):
            left = self._leaders[left]
            right = self._leaders[right]
            needs_merge = left != right
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(
                self._leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while len(left) and not np.array_equal(
                grandparents := self._leaders[self._leaders], self._leaders
            ):
                self._leaders = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return one `TALLY_SCHEMA` row per linked item."""
        linked = np.flatnonzero(self.n_links)
        columns = [
            self._items.take(linked),
            self._items.take(self._leaders[linked]),
            self.n_links[linked],
        ]
        return pa.record_batch(columns, ["item", "leader", "n_links"])


def build_tiles(
    block_pairs: DataFrame, blocks: DataFrame, single_blocks: DataFrame
) -> DataFrame:
    """Join `block_pairs` to `blocks` (name, content) to build tiles (a, b, left, right).

    Each row of `single_blocks` is appended as a tile with null `b` and `right`.
    """
    pair_tiles = (
        stored(block_pairs)
        .join(blocks.toDF("a", "left"), "a")
        .join(blocks.toDF("b", "right"), "b")
    )
    return pair_tiles.unionByName(
        single_blocks.toDF("a", "left"), allowMissingColumns=True
    )


def resolve_pair_ids(links: DataFrame, items: DataFrame) -> DataFrame:
    """Replace items `a` and `b` of each link with their first member IDs, ordered so that `id_a` <= `id_b`."""
    metric_cols = [name for name in links.columns if name not in ("a", "b")]
    for side in "ab":
        links = links.join(
            items.selectExpr(f"item AS {side}", f"first AS first_{side}"), side
        )
    return links.selectExpr(
        "least(first_a, first_b) AS id_a",
        "greatest(first_a, first_b) AS id_b",
        *metric_cols,
    )


def assign_link_groups(
    members: DataFrame, items: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links` and `first`, the minimum member of the connected component, to `members` (item, member, ...).

    `items` holds each item's row count (`copies`) and its `first` member. Duplicates of an item count as linked to
    each other. A member with a null item has no links.
    """
    summaries = stored(summaries)
    components = connected_components(
        summaries.select("item", "leader")
    ).withColumnRenamed("node", "item")
    link_counts = summaries.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    linked = stored(
        link_counts.join(components, "item").join(items.select("item", "first"), "item")
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("first_of_group")
    )
    linked = attach(linked, [col("component")], representatives).select(
        "item", "n_links", "first_of_group"
    )
    groups = items.join(linked, "item", "left").selectExpr(
        "item",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(first_of_group, first) AS first",
    )
    return attach(members, [col("item")], groups.filter("n_links > 0")).withColumns(
        {"n_links": coalesce("n_links", lit(0)), "first": coalesce("first", "member")}
    )
