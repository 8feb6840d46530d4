import random
from fractions import Fraction
from itertools import combinations

import pytest

from lakescope.operators.components import connected_components
from lakescope.operators.similarity import cluster_similar_sets
from tests.helpers import make_df, group_rows


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_components(df, node_column):
    groups = group_rows(df.collect(), lambda row: row.component).values()
    return {frozenset(row[node_column] for row in members) for members in groups}


def test_connected_components_merges_path_and_star_graphs_across_chunks(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, i) for i in range(1001, 1300)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    result = connected_components(
        make_df(spark, "a int, b int", edges * 2), edges_per_chunk=60
    )
    assert collect_components(result, "node") == components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("crowded", [3, 128])
def test_clustering_matches_brute_force_jaccard(spark, crowded):
    rng, threshold = random.Random(3), Fraction(4, 5)
    sets = {frozenset(rng.sample(range(14), rng.randrange(1, 13))) for _ in range(150)}
    sets |= {frozenset(range(start, start + 9)) for start in range(100, 130)}
    sets = list(
        sets | {frozenset([*range(200, 208), extra]) for extra in range(300, 360)}
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    sets_df = make_df(spark, "id int, tokens array<int>", enumerate(map(sorted, sets)))
    assert collect_components(
        cluster_similar_sets(sets_df, threshold, crowded), "id"
    ) == components(range(len(sets)), edges)


@pytest.mark.parametrize(
    ("own_tokens", "groups"), [(1, 1), (2, 60_000)], ids=["all linked", "none linked"]
)
def test_clustering_avoids_pairwise_comparison_of_near_duplicate_sets(
    spark, own_tokens, groups
):
    tokens_expr = f"concat(sequence(-8L, -1L), sequence(2 * id + 1, 2 * id + {own_tokens})) as tokens"
    clusters_df = cluster_similar_sets(
        spark.range(60_000).selectExpr("id", tokens_expr), Fraction(4, 5)
    )
    assert clusters_df.select("component").distinct().count() == groups
