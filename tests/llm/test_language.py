import random

import numpy as np
import pyarrow as pa
import pytest

from lakescope.llm import queries
from lakescope.llm.language import (
    FtrlParams,
    identify_languages,
    keep_identified,
    train_language_model,
)
from tests.helpers import assert_same_rows, collect_dicts, read_table_rows
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

# Three synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "ka": ["kat", "tam", "mak"],
    "ak": ["akt", "atm", "amk"],
    "el": ["λο", "γος", "φι"],
}


def generate_language_text(language, seed, length=20):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(length)
    )


EXAMPLES = [
    (i, generate_language_text(language, i), language)
    for i, language in enumerate(list(SYLLABLES) * 50)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "ka"),
        (901, "", "ak"),
        (902, "kat", None),
        (None, "kat", "zz"),
        EXAMPLES[0],
    ]
    return train_language_model(
        documents(spark, EXAMPLES + edge_cases, LABELLED_DOCUMENTS_SCHEMA),
        ftrl=FtrlParams(shard_examples=50),
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (i, generate_language_text(language, -i).upper(), language)
        for i, language in enumerate(list(SYLLABLES) * 10)
    ]
    rows.append((99, "12 " * 500_000 + generate_language_text("ak", 0), "ak"))
    predictions = identify_languages(
        documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA), model
    )
    assert_same_rows(
        predictions.filter("score > 0.8").select("doc_id", "language"),
        [(i, lang) for i, _, lang in rows],
    )


def test_logits_are_independent_of_window_size(model, monkeypatch):
    texts = pa.array(
        [generate_language_text("ka", 1), None, generate_language_text("el", 2), "a"]
    )
    expected, _ = model.logits(texts)
    monkeypatch.setattr("lakescope.llm.language.WINDOW", 7)
    assert np.array_equal(model.logits(texts)[0], expected)


def test_edge_case_rows(spark, model):
    docs = documents(spark, [*make_edge_case_documents(), (1, "12 + 3 🙂")])
    result = collect_dicts(identify_languages(docs, model))
    assert len(result) == docs.count() and all(0 <= row["score"] <= 1 for row in result)
    assert {
        (row["doc_id"], row["score"]) for row in result if row["language"] == "und"
    } == {(doc_id, 0) for doc_id in (1, 1000, 1001, 1002)}
    assert_same_rows(
        keep_identified(docs, model, 0), docs.filter("doc_id > 1002 OR doc_id IS NULL")
    )


def test_training_ignores_partitioning_and_stronger_l1_increases_sparsity(spark):
    first, second = (
        train_language_model(documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA), 90)
        for rows in (EXAMPLES, EXAMPLES[::-1])
    )
    assert (
        np.array_equal(first.weights, second.weights)
        and first.temperature == second.temperature
    )
    sparse_model = train_language_model(
        documents(spark, EXAMPLES, LABELLED_DOCUMENTS_SCHEMA), 90, FtrlParams(l1=1)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(first.weights) / 2
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = train_language_model(documents(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert_same_rows(
        identify_languages(docs, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(keep_identified(docs, model, 0.5).select("doc_id"), [(1,)])
    assert identify_languages(documents(spark, []), model).count() == 0


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    result = collect_by_id(queries.document_languages(spark, sample_dir))
    pairs = [
        (result[row["doc_id"]], row["lang"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    correct, scores = np.array(
        [
            (row["lang_pred"] == lang, row["score"])
            for row, lang in pairs
            if row["held_out"]
        ]
    ).T
    assert correct.mean() > 0.98 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.02
    )
