import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import summarize_links, table, with_clashing_columns
from tests.support import failing_first_attempts
from themeloom.llm.cells import Cell, build_cells, extract_top_trees, build_tree_tiles
from themeloom.llm.cover_tree import (
    CoverTree,
    chord_distance,
    find_nearby_leaves,
    find_linked_nodes,
    iter_point_pairs,
)
from themeloom.llm.embeddings import CosineJoin
from themeloom.llm.jobs import embedding_duplicates, read_corpus_table
from themeloom.llm.upper_tree import UpperTree
from themeloom.llm.workers import prepare_workers

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def normalize_rows(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_clustered_vectors(rng, n_points, dim):
    centres = normalize_rows(np.random.default_rng(0).normal(size=(6, dim)))
    noise = (
        rng.normal(size=(n_points, dim))
        * rng.choice([1e-9, 0.02, 0.2, 1], (n_points, 1))
        / math.sqrt(dim)
    )
    return normalize_rows(centres[rng.integers(6, size=n_points)] + noise)


def expected_links(vectors, threshold=0.95):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, vector in enumerate(vectors)
        if vector and None not in vector and 0 < math.hypot(*vector) < math.inf
    }
    pairs = combinations(unit_vectors.items(), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left) == len(right) and left @ right >= threshold
    ]


def descend(spark, points, reach, cell_bytes):
    prepare_workers(spark)
    rows = [
        (index.to_bytes(4), 1, point) for index, point in enumerate(points.tolist())
    ]
    items_df = table(spark, rows, "item BINARY, copies BIGINT, vector ARRAY<DOUBLE>")
    descent = UpperTree(reach, cell_bytes, fan_out=8).descend(items_df, settle=False)
    return descent, build_cells(descent, cell_bytes)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, order = CoverTree.build(
        make_clustered_vectors(np.random.default_rng(1), 400, 4)
    )
    assert sorted(order) == list(range(400))
    for node in np.flatnonzero(tree.radii > 1e-4):
        children, child_radius = tree.children(node), 2.0 ** (
            math.ceil(math.log2(tree.radii[node])) - 1
        )
        assert (
            tree.starts[children[0]] == tree.starts[node]
            and tree.sizes[children].sum() == tree.sizes[node]
        )
        assert tree.radii[children].max() <= child_radius
        assert all(
            np.linalg.norm(a - b) >= child_radius * (1 - 1e-6)
            for a, b in combinations(tree.centres(children), 2)
        )


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.95, 0.9999])
def test_traversal_finds_each_similar_pair_exactly_once(width, threshold):
    rng = np.random.default_rng(width)
    left, right = (
        CoverTree.build(make_clustered_vectors(rng, n_points, width))[0]
        for n_points in (300, 200)
    )
    batches = (
        batch
        for nodes in find_linked_nodes(left, right, threshold)
        for batch in iter_point_pairs(left, right, nodes)
    )
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    assert actual == list(zip(*np.nonzero(left.points @ right.points.T >= threshold)))


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.95, 0.9999, 1 - 1e-9])
def test_top_tree_pruning_preserves_all_similar_pairs(width, threshold):
    rng = np.random.default_rng(width)
    max_distance = float(chord_distance(threshold))
    cells = []
    point_sets = [
        make_clustered_vectors(rng, n_points, width) for n_points in (300, 200)
    ]
    for tree, order in map(CoverTree.build, point_sets):
        cells.append(Cell(pa.array(order), np.ones(len(order), int), tree))
    candidate_leaves = find_nearby_leaves(
        *(cell.crown(max_distance).tree for cell in cells), max_distance
    )
    left, right = (
        Cell.of_buds(cell.buds(max_distance).take(ids[::-1]))
        for cell, ids in zip(cells, candidate_leaves)
    )
    actual = []
    for nodes in find_linked_nodes(left.tree, right.tree, threshold):
        for a, b in iter_point_pairs(left.tree, right.tree, nodes):
            actual += zip(
                left.items.take(a).to_pylist(), right.items.take(b).to_pylist()
            )
    assert sorted(actual) == list(
        zip(*np.nonzero(point_sets[0] @ point_sets[1].T >= threshold))
    )


def test_upper_tree_satisfies_cover_tree_invariants(spark):
    points = make_clustered_vectors(np.random.default_rng(5), 2000, 6)
    descent, cells = descend(spark, points, reach=0.05, cell_bytes=3000)
    nodes = {row.node: row for row in descent.nodes.collect()}
    trees = cells.toArrow()
    children = {node_id: [] for node_id, node in nodes.items() if not node.is_rim}
    for node in nodes.values():
        if node.parent is not None and not node.is_rim:
            children[node.parent].append((node.ball.centre, node.ball.radius))
            assert node.half <= nodes[node.parent].half / 2
    for node_id, balls in children.items():
        assert all(
            math.dist(a, b) >= nodes[node_id].half * (1 - 1e-6)
            for (a, _), (b, _) in combinations(balls, 2)
        )
    for parent, cell in zip(trees["parent"].to_pylist(), map(Cell.read, trees["tree"])):
        node, top_nodes = nodes[parent], cell.tree.children(0)
        children[node.parent if node.is_rim else parent] += zip(
            cell.tree.centres(top_nodes).tolist(), cell.tree.radii[top_nodes]
        )
        assert cell.tree.points.nbytes <= 3000
        while node:
            assert (
                np.linalg.norm(cell.tree.points - node.ball.centre, axis=1).max()
                <= node.ball.radius + 1e-12
            )
            node = nodes.get(node.parent)
    for node_id, balls in children.items():
        centres, radii = zip(*balls)
        assert (
            nodes[node_id].ball.centre in centres
            and max(radii) <= nodes[node_id].half + 1e-6
        )
    assert len({node.half for node in nodes.values()}) >= 4
    assert sum(len(tree["items"]) for tree in trees["tree"]) == len(points)


def test_shuffle_volume_scales_linearly_for_tight_clusters(spark):
    rng = np.random.default_rng(6)
    max_distance = float(chord_distance(0.95))
    for n_clusters in (100, 400):
        centres = rng.normal(size=(n_clusters, 64)).repeat(20, axis=0)
        points = normalize_rows(centres + rng.normal(size=centres.shape) / 20)
        descent, cells = descend(
            spark, rng.permutation(points), max_distance, cell_bytes=1 << 17
        )
        size_expr = "sum(size(left.items) + coalesce(array_size(right.items), 0))"
        assert build_tree_tiles(cells, descent.pairs, max_distance).selectExpr(
            size_expr
        ).first()[0] < 2 * len(points)
        n_cells, n_centres = (
            extract_top_trees(cells, max_distance)
            .selectExpr("count(*)", "sum(size(tree.items))")
            .first()
        )
        assert n_cells >= len(points) / 256 and n_centres < 2 * n_clusters


def test_groups_are_complete_after_write_task_retries(spark):
    vectors = make_clustered_vectors(np.random.default_rng(7), 200, 16).tolist()
    with failing_first_attempts():
        groups_df = CosineJoin(cell_bytes=4000).groups(
            table(spark, list(enumerate(vectors)), SCHEMA)
        )
    assert Counter(row[:3] for row in groups_df.collect()) == summarize_links(
        range(200), expected_links(vectors)
    )


@pytest.mark.parametrize("join", [CosineJoin(), CosineJoin(cell_bytes=2000, fan_out=4)])
def test_groups_match_brute_force(spark, join):
    vectors = make_clustered_vectors(np.random.default_rng(2), 250, 6).tolist()
    vectors += [[math.cos(angle), math.sin(angle)] for angle in np.arange(0, 3, 0.3)]
    vectors += [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e300, 1.0],
        [1e-300, -0.0],
    ]
    vectors += [vectors[0]] * 30
    ids = [*range(len(vectors) - 3, 0, -1), None, 5, 5]
    rows = join.groups(
        with_clashing_columns(table(spark, list(zip(ids, vectors)), SCHEMA))
    ).collect()
    assert Counter(row[:3] for row in rows) == summarize_links(
        ids, expected_links(vectors)
    )
    assert all(
        row.kept == (row.vec_id is not None and row.vec_id == row.component_id)
        for row in rows
    )


def test_prunes_distant_cells_without_losing_pairs(spark):
    vectors = [[math.cos(angle), math.sin(angle)] for angle in np.linspace(0, 6, 300)]
    join = CosineJoin(0.999, cell_bytes=500)
    df = table(spark, list(enumerate(vectors)), SCHEMA)
    assert sorted(pair[:2] for pair in join.pairs(df).collect()) == expected_links(
        vectors, 0.999
    )
    n_cells, n_tiles = (
        join._tiles(df, settle=False)[2]
        .selectExpr("count_if(right IS NULL)", "count(*)")
        .first()
    )
    assert n_cells >= 10 and n_tiles < 4 * n_cells


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    points = normalize_rows(
        np.vstack([1 + rng.normal(size=(900, 32)) * 0.05, rng.normal(size=(60, 32))])
    )
    vectors = [*points.tolist(), *points[:20].tolist()]
    join = CosineJoin(cell_bytes=16_000, fan_out=8)
    df = table(spark, list(enumerate(vectors)), SCHEMA)
    expected = [
        (n, 0, n) if 900 <= n < 960 else (n, 919, 0) for n in range(len(vectors))
    ]
    assert sorted(row[:3] for row in join.groups(df).collect()) == expected
    pair_count_expr = "sum(size(left.items) * size(coalesce(right, left).items))"
    assert join._tiles(df, settle=True)[2].selectExpr(pair_count_expr).first()[
        0
    ] < 100 * len(vectors)


def test_empty_input_returns_no_groups(spark):
    assert CosineJoin().groups(table(spark, [], SCHEMA)).collect() == []


def test_embedding_duplicates_job_groups_every_vector(spark, data_root, tmp_path):
    sample_df = read_corpus_table(spark, f"{data_root}/sf0.001", "embeddings")
    vectors = np.array([row.embedding for row in sample_df.collect()])
    # Add synthetic near duplicates, two per source vector, with similarities on both sides of the threshold.
    noise = (
        np.random.default_rng(4).normal(size=(120, 64))
        * np.linspace(0.01, 0.06, 120)[:, None]
    )
    vectors = np.vstack(
        [vectors, normalize_rows(vectors[:60]).repeat(2, axis=0) + noise]
    ).tolist()
    table(spark, list(enumerate(vectors)), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = embedding_duplicates(spark, str(tmp_path)).collect()
    links = expected_links(vectors)
    assert (
        Counter(row[:3] for row in rows) == summarize_links(range(len(vectors)), links)
        and 50 < len(links) < 150
    )
