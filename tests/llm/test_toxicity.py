"""All abusive sentences in this file are synthetic test data."""

import random

import numpy as np
import pytest

from lakescope.llm import queries
from lakescope.llm.toxic_grammar import Lexicon, find_abusive_clauses, build_grammar
from lakescope.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from lakescope.llm.transducers import Transducer
from tests.helpers import assert_same_rows, collect_dicts, read_table_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
GRAMMAR = build_grammar()


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(0)
    first, second = (
        Transducer(
            [
                {
                    x: (rng.randrange(4), rng.choice("abc"), rng.randrange(9))
                    for x in "abc"
                }
                for _ in range(4)
            ]
        )
        for _ in range(2)
    )
    symbols = rng.choices("abc", k=200)
    intermediate_symbols, weights = zip(*first.run(symbols))
    expected = [
        (symbol, w1 + w2)
        for w1, (symbol, w2) in zip(weights, second.run(intermediate_symbols))
    ]
    assert list(first.compose(second).run(symbols)) == expected


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You are such an IDIOT!", 3),
        ("What an idiot.", 1.5),
        ("You’re trash", 2),
        ("Take out the trash.", 0.5),
        ("You are not an idiot.", 0),
        ("No, you idiot.", 3),
        ("It is not. Idiot.", 1.5),
        ("She said that he is an idiot.", 0.1),
        ('The post "you are a moron. Scum!" was removed.', 0.2),
        ('A 5" nail, you moron.', 3),
        ("She said so. You moron.", 3),
        ("I am going to kill you.", 3),
        ("Ich werde dich töten.", 3),
        ("I would never hurt you.", 0),
        ("I will kill the process.", 0),
        ("This might hurt you.", 0.6),
        ("He wrote I will kill you.", 0.1),
        ("The closer oxymoron.", 0),
    ],
)
def test_clause_weights(text, weight):
    clauses = find_abusive_clauses(text, Lexicon().classify, GRAMMAR)
    assert sum(clause["weight"] for clause in clauses) == pytest.approx(weight)


def test_edge_case_rows_and_abusive_clause_at_end_of_long_text(spark):
    long_text = f"İ 🙂 {generate_text(1, 100_000)}. You are an idiot"
    docs = documents(spark, [*make_edge_case_documents(), (1, long_text)])
    scored = collect_dicts(score_toxicity(docs, ToxicityModel()))
    (toxic_row,) = [row for row in scored if not 0 < row["score"] < 0.05]
    assert len(scored) == docs.count() and toxic_row["score"] > 0.9
    assert [
        long_text[clause["start"] : clause["end"]] for clause in toxic_row["clauses"]
    ] == ["You are an idiot"]
    assert_same_rows(
        drop_toxic(docs, ToxicityModel(), 0.7), docs.filter("NOT doc_id <=> 1")
    )


def test_learns_toxic_stems_without_flagging_benign_words_in_near_duplicates(spark):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 30)} grobk{seed}a {generate_text(-seed, 30)} grobk{seed}b"

    benign_words = " ".join(f"bystander{letter}" for letter in "abc")
    clean = [generate_text(seed, 60) for seed in range(600)]
    toxic = [make_toxic_text(seed) for seed in range(1000, 1040)]
    toxic += [
        f"{apply_random_edits(generate_text(5, 40), 1, seed)} {make_toxic_text(7)} {benign_words}"
        for seed in range(30)
    ]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))] + [
        (None, 1),
        (0, None),
        (1000, 1),
        (1, 0),
    ]
    docs = documents(spark, [*enumerate(clean + toxic), *make_edge_case_documents()])
    model = train_toxicity(docs, documents(spark, labels, LABELS_SCHEMA))
    scored = collect_by_id(
        score_toxicity(
            documents(
                spark, [(1, "Grobkish."), (2, benign_words), (3, "Not a grobk.")]
            ),
            model,
        )
    )
    assert [doc_id for doc_id, row in scored.items() if row["score"] >= 0.7] == [1]


def test_empty_tables(spark):
    assert (
        train_toxicity(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, []), ToxicityModel()).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    result = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    pairs = [
        (result[row["doc_id"]], row["toxic"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    predicted, is_toxic = np.array(
        [(row["predicted"], label) for row, label in pairs if row["held_out"]], bool
    ).T
    assert predicted[is_toxic].mean() >= 0.8 and predicted[~is_toxic].mean() <= 0.01
