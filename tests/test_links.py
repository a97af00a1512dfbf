"""Test pointer-doubling graph traversal against a naive edge-by-edge traversal."""

import random
import re

import pytest

from dimsync.operators.links import total_subtrees, walk_to_end
from tests.support.compare import assert_rows, create_dataframe


def tangle(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, *range(node - 9, node + 4)]) for node in range(300)}


GRAPHS = {
    "deep chain": {node: node - 1 for node in range(300)},
    "long cycle with a longer tail": {
        node: node - 1 if node else 36 for node in range(130)
    },
    "cycles only": {node: node - node % 8 + (node + 3) % 8 for node in range(32)}
    | {40: 40},
    "star": {node: 0 if node else None for node in range(300)},
    "tangle": tangle(seed=3),
}


@pytest.fixture(params=GRAPHS)
def parents(request):
    graph = GRAPHS[request.param]
    return {node: parent if parent in graph else None for node, parent in graph.items()}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


def test_walk_to_end_matches_naive_traversal(spark, parents):
    def get_expected(node):
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] is not None:
            return node, None, None, None
        return node, path[-1], len(path) - 1, str(path[::-1])

    nodes_df = create_dataframe(spark, parents.items(), "node INT, parent INT")
    paths_df = walk_to_end(nodes_df, "node", with_path=True)
    assert_rows(
        paths_df.selectExpr("node", "end", "steps", "string(path)"),
        map(get_expected, parents),
    )


def test_subtree_totals_count_each_node_once(spark, parents):
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            totals[ancestor] += node - 5
    nodes_df = create_dataframe(spark, parents.items(), "node INT, parent INT")
    weighted_df = nodes_df.withColumn("weight", nodes_df.node - 5)
    assert_rows(
        total_subtrees(weighted_df, ["weight"]).select("node", "total_weight"),
        totals.items(),
    )


def test_plan_size_estimates_do_not_compound_across_iterations(spark, capsys):
    chain_df = spark.range(2000).selectExpr("id AS node", "nullif(id, 0) - 1 AS parent")
    walk_to_end(chain_df, "node").explain("cost")
    assert not re.search(r"E\+\d{4}", capsys.readouterr().out)
