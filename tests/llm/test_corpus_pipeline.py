import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakescope.session import materialize
from tests.helpers import make_arrow_table, assert_same_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text(999, 30)


def write_tables(data_dir, rows):
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, rows),
        "labels": make_arrow_table("doc_id long, toxic int", []),
        "benchmark": make_arrow_table(
            "item_id long, text string", [(1, BENCHMARK_ITEM)] if rows else []
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def rows():
    # The insult is synthetic test data for the toxicity filter.
    bad_docs = enumerate(
        [
            "12 34",
            f"{generate_text(51, 99)}. You idiot!",
            apply_random_edits(generate_text(1, 300), 2, 0),
            f"Q: {BENCHMARK_ITEM}",
        ],
        50,
    )
    texts = [
        *((i, generate_text(i, 300)) for i in range(1, 30)),
        *bad_docs,
        *make_edge_case_documents(),
    ]
    return [
        (doc_id, text, "en" if doc_id else None, "a" if doc_id else None)
        for doc_id, text in texts
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, rows):
    data_dir, docs = write_tables(tmp_path, rows), documents(
        spark, rows, DOCUMENTS_SCHEMA
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        removed_ids[name], docs = {
            row.doc_id for row in docs.exceptAll(filtered_df).collect()
        }, filtered_df
    assert removed_ids == {
        "language_id": {50, 1000, 1001, 1002},
        "toxicity": {51},
        "near_duplicates": {52, 1003, None},
        "decontamination": {53},
    }


def test_run_builds_mixture_from_filtered_documents(spark, tmp_path, rows):
    rows = [*rows, (60, generate_text(60, 5), None, None)]
    mixture_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    expected = [(i, 1) for i in range(1, 30)] + [(60, 1), (60, 2), (60, 3)]
    assert_same_rows(
        mixture_df.filter("doc_id < 1000").select("doc_id", "copy"), expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0
