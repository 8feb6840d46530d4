import math
import random
from fractions import Fraction

import numpy as np
import pytest

from lakescope.llm import queries
from lakescope.llm.mixing import (
    LANDING_DOCUMENTS,
    run_flight_phase,
    mix_sources,
    allocate_budget,
    replicate_documents,
)
from tests.helpers import assert_same_rows, collect_dicts, group_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_documents, tokenize_words

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 960, "b": 10, "c": 100, None: 0, "e": 5}
    weights = {"a": 1, "b": 2, "c": 1, None: 3, "e": 0}
    assert allocate_budget(sizes, weights, Fraction(1000), 3) == {
        "a": 670,
        "b": 30,
        "c": 300,
        None: 0,
        "e": 0,
    }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(60)
    sizes = np.concatenate([rng.integers(0, 1000, 40), np.full(20, 7)]).astype(float)
    samples = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert (((samples > 0) & (samples < 1)).sum(axis=1) <= LANDING_DOCUMENTS).all()
    assert samples.sum(axis=1) == pytest.approx(probs.sum())
    assert samples @ sizes == pytest.approx(probs @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_multilevel_sampling_of_skewed_source_is_balanced_and_deterministic(spark):
    rng = random.Random(3)
    rows = [
        (i, "w " * rng.randint(1, 300), rng.choice(["hot"] * 8 + ["a", None]))
        for i in range(2000)
    ]
    weights = {"hot": 5, "a": 1, None: 2}
    mix = collect_dicts(
        mix_sources(
            documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA), weights, block_rows=100
        )
    )
    for group in group_rows(mix, lambda row: row["source"]).values():
        rate = group[0]["target"] / group[0]["source_size"]
        assert {row["copies"] for row in group} == {math.floor(rate), math.ceil(rate)}
        assert sum(row["copies"] * row["size"] for row in group) == pytest.approx(
            group[0]["target"], abs=20
        )
        assert sum(row["copies"] for row in group) == pytest.approx(
            rate * len(group), abs=2
        )
    assert_same_rows(
        mix_sources(
            documents(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(7),
            weights,
            block_rows=100,
        ),
        mix,
    )


def test_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_documents()] + [
        (1, "", "wordless"),
        (2, "a b", "unweighted"),
        (3, "a", None),
    ]
    docs = documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    mix_df = mix_sources(docs, {"odd": 1, "wordless": 1, None: 1, "absent": 1})
    assert_same_rows(
        mix_df.select("doc_id", "size"),
        [(doc_id, len(tokenize_words(text))) for doc_id, text, _ in rows],
    )
    subset_df = mix_df.filter("doc_id < 4").select("doc_id", "target", "copies")
    assert_same_rows(subset_df, [(1, 0.0, 0), (2, 0.0, 0), (3, 3.0, 3)])
    replicated_df = replicate_documents(docs, mix_df).filter("doc_id < 4")
    assert_same_rows(
        replicated_df.select("doc_id", "copy", "copies"),
        [(3, copy, "clash") for copy in (1, 2, 3)],
    )


def test_empty_table(spark):
    assert mix_sources(documents(spark, [], SOURCED_DOCUMENTS_SCHEMA), {}).count() == 0


def test_assigns_source_weights_round_robin_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "", source) for source in (None, "é", "b", "Z", "", "b")],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    assert queries.assign_source_weights(docs) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_source_mix_query(spark, sample_dir):
    sizes = {
        row["doc_id"]: len(tokenize_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    mix = collect_dicts(queries.source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in mix} == sizes
    assert all(row["taken"] <= 3 * row["size"] for row in mix)
    source_groups = group_rows(mix, lambda row: row["source"]).values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        sum(sizes.values())
    )
    for group in source_groups:
        assert sum(row["taken"] for row in group) == pytest.approx(
            group[0]["target"], rel=0.02
        )
