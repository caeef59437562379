"""The bipartite membership network, with skew-aware joins for message passing between concepts and stocks."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.scaling.skew import HotKeys, salt_and_repartition, join_presalted


@dataclass(frozen=True)
class Network:
    """One edge per (`concept`, `symbol`) pair, plus the hot keys that have too many edges for one task."""

    edges: DataFrame
    large_concepts: HotKeys
    common_stocks: HotKeys

    @classmethod
    def of(cls, memberships: DataFrame) -> "Network":
        """Build a network by checkpointing the edges and detecting hot concept and symbol keys."""
        edges = materialize(memberships)
        hot_keys = run_concurrently(
            edges.sparkSession,
            lambda: HotKeys.find(edges, "concept"),
            lambda: HotKeys.find(edges, "symbol"),
        )
        return cls(edges, *hot_keys)

    def with_edges(self, edges: DataFrame) -> "Network":
        """Return a copy of the network with different edge columns, reusing its hot keys."""
        return replace(self, edges=edges)

    def join_concepts(self, values: DataFrame) -> DataFrame:
        """Join the edges with `values` on `concept`."""
        return join_presalted(self._by_concept, values, self.large_concepts)

    def join_stocks(self, values: DataFrame) -> DataFrame:
        """Join the edges with `values` on `symbol`."""
        return join_presalted(self._by_stock, values, self.common_stocks)

    def join_both(
        self, concept_values: DataFrame, stock_values: DataFrame
    ) -> DataFrame:
        """Join the edges with `concept_values` on `concept` and with `stock_values` on `symbol`."""
        return self.with_edges(self.join_concepts(concept_values)).join_stocks(
            stock_values
        )

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Persist the edges partitioned by each join key, so that iterations shuffle only the node values.

        Partitions lost to an executor failure are recomputed from the checkpoint.
        """
        cached_edges = [self._by_concept.persist(), self._by_stock.persist()]
        try:
            yield
        finally:
            for df in cached_edges:
                df.unpersist()

    @cached_property
    def _by_concept(self) -> DataFrame:
        return salt_and_repartition(self.edges, self.large_concepts, by=["symbol"])

    @cached_property
    def _by_stock(self) -> DataFrame:
        return salt_and_repartition(self.edges, self.common_stocks, by=["concept"])


def union_nodes(concepts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Union per-concept and per-stock values into one table keyed by `node_kind` and `node`."""
    value_cols = [column for column in concepts.columns if column != "concept"]
    return concepts.selectExpr(
        "'concept' AS node_kind", "concept AS node", *value_cols
    ).unionByName(
        stocks.selectExpr("'stock' AS node_kind", "symbol AS node", *value_cols)
    )
