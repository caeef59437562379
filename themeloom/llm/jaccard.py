"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets are deduplicated into one item. Items with too many unique shingles cannot
reach the threshold and are pruned. `set_tiles` partitions the remaining pairs into tiles of bounded size, and
`set_relations` joins each tile.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
)

from themeloom.llm.frames import (
    digest,
    row_key,
    stored,
    materialize_with_cleanup,
    unique_column_names,
    text_or_empty,
)
from themeloom.llm.links import assign_link_groups, resolve_pair_ids
from themeloom.llm.set_tiles import Tiling, list_edges, aggregate_edges
from themeloom.llm.shingle_counts import find_shared_shingles
from themeloom.llm.workers import prepare_workers


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `width` words with A-Z lowercased, compared by a 64-bit hash; a shorter text is a single shingle.
    Null texts and texts with no words are never linked. Repeated rows count as ordinary duplicates. Texts are
    processed in full, using about 30 bytes of memory per input byte, and empty input returns no rows.
    `block_shingles` sets the block size and does not affect the result.
    """

    threshold: float = 0.75
    width: int = 5
    block_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold lies above 0 and up to 1, and a shingle has at least one word"
            )

    def groups(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return one row (doc_id, n_shingles, component_id) per document, plus n_links if `count_links` is set.

        `component_id` is the minimum doc_id in the row's connected component, ignoring null ids.
        `n_links` is the number of other rows directly linked to it. Counting links requires a pairwise comparison
        of all distinct near-duplicates of a text, which computing only the components avoids.
        """
        grouped = self._grouped(docs, col("doc_id"), count_links)
        count_cols = ["n_links"] if count_links else []
        return grouped.selectExpr(
            "member AS doc_id",
            "size AS n_shingles",
            "first AS component_id",
            *count_cols,
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return (id_a, id_b, jaccard) for linked pairs of distinct shingle sets, using each one's minimum doc_id."""
        _, items, sets = self._sets(docs, col("doc_id"), merge_variants=False)
        return resolve_pair_ids(
            list_edges(self._tiling.tiles(sets), self._ratio), items
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum doc_id in each connected component, ordering null ids last."""
        member = struct(
            col("doc_id").isNull().alias("lacks_id"), "doc_id", row_key().alias("key")
        )
        key, rank = unique_column_names(docs, "key", "place")
        keys_to_keep = materialize_with_cleanup(
            lambda: self._grouped(docs, member, count_links=False)
            .select(col("first.key").alias(key))
            .distinct()
        )
        # Rows with the same id and text can differ in other columns, so break ties deterministically.
        tie_breakers = [
            col(f"`{name.replace('`', '``')}`")
            for name in docs.columns
            if name != "text"
        ]
        window = Window.partitionBy(key).orderBy(struct(*tie_breakers).cast("string"))
        deduped = (
            docs.withColumn(key, row_key())
            .withColumn(rank, row_number().over(window))
            .filter(f"{rank} = 1")
        )
        return deduped.join(keys_to_keep, key, "semi").drop(key, rank)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _tiling(self) -> Tiling:
        return Tiling(self._ratio, self.block_shingles)

    def _grouped(self, docs: DataFrame, member: Column, count_links: bool) -> DataFrame:
        members, items, sets = self._sets(docs, member, merge_variants=True)
        if count_links:
            return assign_link_groups(
                members, items, aggregate_edges(self._tiling.tiles(sets), self._ratio)
            )
        clusters = self._tiling.crowds(sets)
        summaries = aggregate_edges(self._tiling.tiles(sets, clusters), self._ratio)
        return assign_link_groups(
            members, items, summaries.union(clusters.selectExpr("item", "crowd", "1L"))
        ).drop("n_links")

    def _sets(
        self, docs: DataFrame, member: Column, merge_variants: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document-to-item mapping, the distinct items and the shingle sets of the join candidates."""
        prepare_workers(docs.sparkSession)
        n_bytes = octet_length("text").alias("n_bytes")
        members = stored(
            docs.select(
                member.alias("member"),
                digest(text_or_empty()).alias("text_key"),
                n_bytes,
            )
        )
        total_bytes = members.agg(F.sum("n_bytes")).first()[0] or 0

        def shingle_distinct_texts() -> DataFrame:
            texts = find_shared_shingles(docs, total_bytes, self.width, self._ratio)
            return self._with_variants_merged(texts) if merge_variants else texts

        texts = materialize_with_cleanup(shingle_distinct_texts)
        members = stored(
            members.join(texts, "text_key").select("member", "item", "size")
        )
        items = members.filter("item IS NOT NULL").groupBy("item")
        items = stored(
            items.agg(count("*").alias("copies"), F.min("member").alias("first"))
        )
        sets = (
            texts.filter("size(tokens) > 0")
            .dropDuplicates(["item"])
            .join(items, "item")
        )
        return (
            members,
            items,
            stored(Tiling.with_families(sets.drop("text_key", "first"))),
        )

    def _with_variants_merged(self, texts: DataFrame) -> DataFrame:
        """Assign one item key to linked sets of equal size that differ only in shingles unique to each text.

        These variants, such as pages built from one template, have identical links, so they count as duplicates.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        meets_threshold = expr(
            f"{denominator}L * size(tokens) >= {numerator} * (2 * size - size(tokens)) AND size > 0"
        )
        return texts.withColumn(
            "item",
            when(meets_threshold, digest(to_json(struct("size", "tokens")))).otherwise(
                col("item")
            ),
        )
