"""Random walks suggest the same concepts whether their steps use lookups or joins."""

import re

from tests.support import (
    override_skew_threshold,
    recorded_plans,
    collect_sorted_rows,
    settings,
)
from themeloom.graphs import suggestions
from themeloom.graphs.network import Network


def build_network(spark):
    edges = spark.range(400).selectExpr(
        "string(pmod(hash(id), 2 + id % 30)) AS concept", "string(id % 70) AS symbol"
    )
    return Network.of(edges.distinct())


def test_visit_counts_are_shuffled_without_concept_names(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans(spark) as plans:
        suggestions.suggest_concepts(build_network(spark), max_error=1)
    shuffle_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput .*", "".join(plans))
        if "visits" in columns
    ]
    assert shuffle_inputs and not any(
        "concept#" in columns for columns in shuffle_inputs
    )


def test_join_fallback_for_high_degree_nodes_matches_lookup_results(spark, monkeypatch):
    network = build_network(spark)
    lookup_results = collect_sorted_rows(
        suggestions.suggest_concepts(network, max_error=1)
    )
    monkeypatch.setattr(suggestions, "_MOST_LISTED_MEMBERS", 12)
    monkeypatch.setattr(suggestions, "_MOST_LISTED_CONCEPTS", 4)
    with override_skew_threshold(spark, 128):
        assert (
            collect_sorted_rows(suggestions.suggest_concepts(network, max_error=1))
            == lookup_results
        )
    assert len(lookup_results) == 700
