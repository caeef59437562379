"""The catalog of concept names and ids. Conflicts resolve to the most recently ingested entry.

The catalog grows with the number of concepts, so it never gets a broadcast hint; Spark broadcasts it
automatically while it is small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from themeloom.scaling.skew import (
    HotKeys,
    find_tiled_join_hot_keys,
    lookup_join,
    get_max_slices,
    salted_join,
)

STORED_ORDER = ("seq",)
FEED_ORDER = ("response_id", "item_no")


@dataclass(frozen=True)
class Names:
    """Catalog entries and the hot ids that have too many entries to join in a single task."""

    entries: DataFrame
    crowded_ids: HotKeys

    @classmethod
    def of(cls, entries: DataFrame) -> "Names":
        """Build from catalog entries, counting the entries per id to detect hot keys."""
        return cls(entries, find_tiled_join_hot_keys(entries, "concept_id"))

    def resolved(self, order: Sequence[str] = STORED_ORDER) -> "Names":
        """Deduplicate to the latest entry for each name."""
        return Names(ids_by_name(self.entries, order), self.crowded_ids)

    def label(
        self,
        df: DataFrame,
        by: Sequence[str],
        skewed_ids: HotKeys | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to every entry for its `concept_id`, salting on `by`, which distinguishes an id's rows.

        `skewed_ids` are the hot keys of `df`, if the caller has already computed them.
        """
        if not self.crowded_ids and not skewed_ids:
            return df.join(self.entries, "concept_id", how)
        # AQE cannot split the partitions of a salted join, so hot keys from both sides must be salted.
        skewed_ids = (
            HotKeys.find(df, "concept_id") if skewed_ids is None else skewed_ids
        )
        hot_keys = skewed_ids.times(self.crowded_ids, get_max_slices(df.sparkSession))
        return salted_join(df, self.entries, hot_keys, by, how)


def ids_by_name(catalog: DataFrame, order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """Return the latest id for each name."""
    return catalog.groupBy("concept").agg(
        max_by("concept_id", struct(*order)).alias("concept_id")
    )


def names_by_id(catalog: DataFrame, order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """Return the latest name for each id."""
    return catalog.groupBy("concept_id").agg(
        max_by("concept", struct(*order)).alias("concept")
    )


def find_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Return each name's latest id, its number of distinct ids, and the latest id's current name."""
    latest_ids = (
        catalog.groupBy("concept", "concept_id")
        .agg(F.max("seq").alias("seq"))
        .groupBy("concept")
        .agg(expr("max_by(concept_id, seq) AS concept_id"), expr("count(*) AS n_ids"))
    )
    current_names = names_by_id(catalog).withColumnRenamed("concept", "current_name")
    return lookup_join(latest_ids, current_names, "concept_id")


def resolve_concept_ids(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `concept_id` for each row's `concept`, or null if the name is not in the catalog."""
    return lookup_join(df, ids_by_name(catalog), "concept", how="left")


def merge_names(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched names into the stored catalog, keeping every id. Both inputs must have one row per id."""
    previous_names = stored.selectExpr("concept_id", "concept AS previous_name")
    return previous_names.join(fetched, "concept_id", "full").selectExpr(
        "concept_id",
        "coalesce(concept, previous_name) AS concept",
        "previous_name",
        """CASE WHEN previous_name IS NULL THEN 'new'
                WHEN concept IS NULL THEN 'missing'
                WHEN concept != previous_name THEN 'renamed'
                ELSE 'unchanged' END AS change_kind""",
    )


def compare_export(exported: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines per exported (name, id) pair, flagging names with multiple ids and pairs found in the catalog."""
    entries = exported.groupBy("concept", "concept_id").agg(expr("count(*) AS n_lines"))
    names = entries.groupBy("concept").agg(expr("count(*) > 1 AS is_ambiguous"))
    stored = catalog.selectExpr("concept", "concept_id", "true AS is_stored").distinct()
    return (
        lookup_join(entries, names, "concept")
        .join(stored, ["concept", "concept_id"], "left")
        .selectExpr(
            "concept",
            "concept_id",
            "n_lines",
            "is_ambiguous",
            "is_stored IS NOT NULL AS in_catalog",
        )
    )
