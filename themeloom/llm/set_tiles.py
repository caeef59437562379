"""Partition a set similarity self-join into tiles of bounded size.

Sets are packed into *blocks* that keep similar sets together. Two blocks are paired in a *tile* only if they share a
token early enough in the rarest-first order. Each pair of sets is in at most one tile, so no edge is counted twice.

The near-duplicates of one text can fill many blocks, which would all be paired with each other. When only connected
components are needed, such a large cluster (the `crowd` column) is found first, in a few linear passes, and its
blocks are then paired only with blocks outside the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, size, sort_array, struct

from themeloom.graphs.components import connected_components
from themeloom.llm.arrays import from_lists, counts_to_offsets
from themeloom.llm.frames import stored, materialize_with_cleanup
from themeloom.llm.links import TALLY_SCHEMA, LinkSummary, build_tiles
from themeloom.llm.set_relations import TokenSets, find_similar_sets
from themeloom.scaling.runtime import spread
from themeloom.scaling.skew import find_tiled_join_hot_keys, tiled_join

# Up to this many blocks per `family` bucket, a pairwise join is cheaper than clustering them first.
_SMALL_BLOCK_COUNT = 8


@dataclass(frozen=True)
class Tiling:
    """Builds the tiles for a similarity join at `threshold`, from blocks of about `block_tokens` tokens."""

    threshold: Fraction
    block_tokens: int

    @staticmethod
    def with_families(sets: DataFrame) -> DataFrame:
        """Add blocking keys to (item, size, copies, tokens, commonness) rows, which the other methods read repeatedly.

        Similar sets tend to have the same MinHash. `family` is the MinHash of the middle tokens; one bucket may hold
        unrelated sets that share a passage. `kin` is the MinHash of the rarest tokens, a secondary key that keeps
        related sets together when a `family` bucket is split.
        """

        def min_token_expr(name: str, first_quarter: int, n_quarters: int) -> str:
            start, length = (
                f"int(n_shared * {quarters} DIV 4) + 1"
                for quarters in (first_quarter, n_quarters)
            )
            return f"array_min(slice(tokens, {start}, {length})) AS {name}"

        sets = sets.withColumn("n_shared", size("tokens").cast("long"))
        return sets.selectExpr(
            "*", min_token_expr("kin", 0, 1), min_token_expr("family", 1, 2)
        )

    def tiles(self, sets: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
        """Return (left, right) tiles that cover every edge, except those within one of the `clusters`."""
        if clusters is None:
            sets = sets.withColumn("crowd", lit(b""))
        else:
            bucket_key = expr("nvl2(crowd, xxhash64(crowd), family)")
            sets = sets.join(clusters, "item", "left").withColumns(
                {"family": bucket_key, "crowd": expr("nvl(crowd, X'')")}
            )
        sets = self._in_blocks(sets)
        blocks = stored(
            sets.groupBy("block", "crowd").agg(
                sort_array(collect_list(_entry())).alias("sets")
            )
        )
        tiles = build_tiles(
            self._block_pairs(sets),
            blocks.drop("crowd"),
            blocks.filter("crowd = X''").drop("crowd"),
        )
        return spread(tiles, "a", "b").select("left", "right")

    def crowds(self, sets: DataFrame) -> DataFrame:
        """Return (item, crowd) rows for connected clusters larger than one block. `crowd` is the ID of one member.

        Sets that contain the key token of a large `family` bucket are rehashed and merged for as long as each
        iteration at least halves the number of clusters. Any edges missed here are found by the tiled join.
        """
        large_buckets = _count_required_parts(
            sets, "family", _SMALL_BLOCK_COUNT * self.block_tokens
        )
        if large_buckets.isEmpty():
            return sets.selectExpr("item", "item AS crowd").limit(0)

        def find_large_clusters() -> DataFrame:
            matching_items = sets.selectExpr("item", "explode(tokens) AS family").join(
                large_buckets, "family", "semi"
            )
            candidates = stored(
                sets.join(matching_items.select("item").distinct(), "item", "semi")
            )
            clusters, n_clusters = (
                candidates.selectExpr("item", "item AS crowd"),
                candidates.count(),
            )
            for seed in count():
                clusters = materialize_with_cleanup(
                    lambda: self._merged(candidates, clusters, seed)
                )
                n_clusters, prev_n_clusters = (
                    clusters.filter("item = crowd").count(),
                    n_clusters,
                )
                if n_clusters == 1 or 2 * n_clusters > prev_n_clusters:
                    break
            large_clusters = _count_required_parts(
                clusters.join(candidates, "item"), "crowd", self.block_tokens
            )
            return clusters.join(large_clusters, "crowd", "semi").select(
                "item", "crowd"
            )

        return materialize_with_cleanup(find_large_clusters)

    def _merged(self, sets: DataFrame, clusters: DataFrame, seed: int) -> DataFrame:
        """Rebucket the sets by a MinHash with `seed`, and merge the clusters whose representatives in a bucket match.

        A cluster's representative is its set with the highest `commonness` in the bucket. Each block also gets the
        bucket's top representative as a pivot, because edited copies often match their original and little else.
        """
        bucket_key = expr(
            f"array_min(transform(tokens, token -> xxhash64(token, {seed}))) AS family"
        )
        representatives = (
            sets.join(clusters, "item")
            .groupBy(bucket_key, "crowd")
            .agg(F.min(_entry()).alias("entry"))
        )
        representatives = stored(
            representatives.withColumn("n_shared", size("entry.tokens"))
        )
        pivots = stored(
            representatives.groupBy("family").agg(F.min("entry").alias("pivot"))
        )
        salted = representatives.join(
            _count_required_parts(representatives, "family", self.block_tokens),
            "family",
            "left",
        )
        salted = salted.withColumn(
            "part", expr(f"pmod(xxhash64(crowd, {seed}), coalesce(family_parts, 1))")
        )
        blocks = (
            spread(salted, "family", "part")
            .groupBy("family", "part")
            .agg(collect_list("entry").alias("entries"))
        )
        blocks = spread(blocks.join(pivots, "family"), "family", "part")
        tiles = blocks.selectExpr(
            "array_prepend(sort_array(entries), pivot) AS left",
            "slice(entries, 1, 0) AS right",
        )
        edges = (
            aggregate_edges(tiles, self.threshold)
            .select("item", "leader")
            .union(clusters)
        )
        components = connected_components(edges).toDF("item", "merged")
        return clusters.join(components, "item", "left").selectExpr(
            "item", "coalesce(merged, item) AS crowd"
        )

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        salted_key = "xxhash64(kin, pmod(xxhash64(item), coalesce(kin_parts, 1)))"
        return (
            sets.join(
                _count_required_parts(sets, "kin", self.block_tokens // 4 + 1),
                "kin",
                "left",
            )
            .join(
                _count_required_parts(sets, "family", self.block_tokens),
                "family",
                "left",
            )
            .withColumn(
                "block",
                expr(
                    f"xxhash64(family, pmod({salted_key}, coalesce(family_parts, 1)))"
                ),
            )
        )

    def _block_pairs(self, sets: DataFrame) -> DataFrame:
        """Return candidate block pairs (a, b), whose sets share a token early enough that they could be similar.

        A token's `reach` is the size of the largest set that could match using only the tokens from that position on.
        The smaller set of a pair needs a `reach` of at least its own size, which few of the prefix tokens have.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix = f"slice(tokens, 1, CAST(n_shared - (size * {numerator} - 1) DIV {denominator} AS INT))"
        max_match_size = (
            f"(n_shared - position) * {numerator + denominator} DIV {numerator} - size"
        )
        postings = sets.selectExpr(
            "block",
            "crowd",
            "size",
            "n_shared",
            f"posexplode({prefix}) AS (position, token)",
        )
        bounds = expr("min(size) AS size"), expr(f"max({max_match_size}) AS reach")
        pairs = _self_join_on_token(
            stored(postings.groupBy("token", "block", "crowd").agg(*bounds))
        )
        candidate_pairs = pairs.filter(
            "a != b AND size_a <= reach_b AND size_b <= reach_a"
        )
        return candidate_pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()


def aggregate_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Aggregate each tile's edges into edge counts and connected components."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [tile.tally(threshold).rows() for tile in _Tile.all_of(batch)]
            )

    return tiles.mapInArrow(aggregate_batches, TALLY_SCHEMA)


def list_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return an (a, b, jaccard) row for each pair of similar items in each tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in _Tile.all_of(batch)):
            for probe, matches, overlaps in tile.links(threshold):
                jaccard = overlaps / (
                    tile.sets.sizes[probe] + tile.sets.sizes[matches] - overlaps
                )
                columns = [
                    tile.items.take(np.full(len(matches), probe)),
                    tile.items.take(matches),
                    jaccard,
                ]
                yield pa.record_batch(columns, ["a", "b", "jaccard"])

    return tiles.mapInArrow(generate_edges, "a BINARY, b BINARY, jaccard DOUBLE")


def _entry() -> Column:
    """Build the struct for one set in a block. Sets with high `commonness` sort first, as they make the best pivots."""
    return struct(expr("-commonness AS rarity"), "item", "size", "copies", "tokens")


def _self_join_on_token(postings: DataFrame) -> DataFrame:
    """Self-join (token, block, crowd, size, reach) rows on token as sides a and b, excluding pairs within a cluster.

    Hot tokens, which occur in many blocks, are split into a grid so that no single task generates all their pairs.
    """
    left, right = (
        postings.toDF("token", side, f"crowd_{side}", f"size_{side}", f"reach_{side}")
        for side in "ab"
    )
    # Join to each token's clusters before joining to their blocks, so pairs within a cluster are never generated.
    probes = left.filter("size_a <= reach_a").join(
        right.select("token", "crowd_b").distinct(), "token"
    )
    probes = stored(probes.filter("crowd_a != crowd_b OR crowd_a = X''"))
    hot_keys = find_tiled_join_hot_keys(
        probes, "token", "crowd_b"
    ), find_tiled_join_hot_keys(right, "token", "crowd_b")
    return tiled_join(probes, right, hot_keys, (["a"], ["b"]))


def _count_required_parts(sets: DataFrame, key: str, tokens_per_part: int) -> DataFrame:
    """Return the values of `key` whose sets need more than one part of the given size, with their part counts."""
    part_counts = sets.groupBy(key).agg(
        expr(f"sum(n_shared) DIV {tokens_per_part} + 1 AS {key}_parts")
    )
    return stored(part_counts.filter(f"{key}_parts > 1"))


class _Tile:
    """The sets of two blocks to join, or of one block to self-join if `right` is missing or empty."""

    def __init__(self, left: pa.StructArray, right: pa.StructArray | None):
        entries = pa.concat_arrays([left, right]) if right else left
        tokens, counts = from_lists(entries.field("tokens"))
        self.items = entries.field("item")
        self._copies = entries.field("copies").to_numpy()
        self.sets = TokenSets(
            entries.field("size").to_numpy(),
            counts_to_offsets(counts),
            tokens.to_numpy(),
        )
        self._n_probes = len(left)
        self._first_indexed = len(left) if right else 0

    @classmethod
    def all_of(cls, batch: pa.RecordBatch) -> Iterator["_Tile"]:
        """Yield one tile for each row of the batch."""
        return (
            cls(left.values, right.values)
            for left, right in zip(batch["left"], batch["right"])
        )

    def links(
        self, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (probe, matches, overlaps) for each set that matches later sets in the tile."""
        return find_similar_sets(
            self.sets, self._n_probes, self._first_indexed, threshold
        )

    def tally(self, threshold: Fraction) -> LinkSummary:
        """Aggregate the tile's edges into edge counts and connected components."""
        summary = LinkSummary(self.items)
        for probe, matches, _ in self.links(threshold):
            summary.n_links[probe] += self._copies[matches].sum()
            summary.n_links[matches] += self._copies[probe]
            summary.join(np.full(len(matches), probe), matches)
        return summary
