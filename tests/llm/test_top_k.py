import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakescope.llm import queries
from lakescope.llm.top_k import SortedLists, top_k
from lakescope.plans import equivalent_sql
from tests.helpers import make_arrow_table, assert_same_rows, run_sql
from tests.llm.corpus import documents

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [1, 100, 10**9])
def test_matches_brute_force_with_ties_and_edge_case_rows(spark, spread):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(rng.choice([0, 3, 6, 6, 6]))])
        for i in range(-20, 200)
    ]
    rows += [(i, rows[0][1]) for i in range(200, 300)]
    edge_cases = [(400, None), (401, [1, None]), (None, [spread] * 6), rows[0], rows[1]]
    query_df = documents(spark, rows[::4] + edge_cases[:4], VECTORS_SCHEMA)
    candidate_df = documents(spark, rows + edge_cases, VECTORS_SCHEMA)
    assert_same_rows(
        top_k(query_df, candidate_df, 5, block_rows=50),
        brute_force_top_k(rows[::4], rows, 5),
    )


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.ones((1000, 4))
    vectors[[7, 500]] = [[90, 80, -70, 60], [50, 60, -70, 80]]
    top_indices, depths = SortedLists(vectors).best(np.array([[1.0, 2, -3, 4]]), 2)
    assert top_indices.tolist() == [[7, 500]] and depths[0] < len(vectors)


@pytest.mark.parametrize(
    ("asking", "offered"), [(0, 0), (0, 3), (3, 0), (1, 1), (3, 3)]
)
def test_fewer_than_k_candidates(spark, asking, offered):
    rows = [(1, [1, 2]), (2, [-1, 0]), (3, [0, 0])]
    result = top_k(
        documents(spark, rows[:asking], VECTORS_SCHEMA),
        documents(spark, rows[:offered], VECTORS_SCHEMA),
        5,
    )
    assert_same_rows(result, brute_force_top_k(rows[:asking], rows[:offered], 5))


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [float("nan")]),
        (3, [float("inf")]),
        (4, [None]),
        (50, [-float("inf")]),
    ]
    pq.write_table(
        make_arrow_table("vec_id long, embedding array<float>", rows),
        tmp_path / "embeddings.parquet",
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 1, -256)]
    )


def test_query_matches_equivalent_sql(spark, sample_dir):
    expected = run_sql(sample_dir, equivalent_sql(queries.nearest_embeddings))
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
