"""Build a training mix from raw documents: language ID, toxicity filtering, deduplication, decontamination, mixing.

Each stage takes the Spark session, the remaining documents, and the input table directory. All but the last return
a subset of their input rows unchanged, including any extra columns regardless of name. Texts are never truncated,
a null language or source does not cause a row to be dropped, and empty input produces empty output. Duplicate rows
are kept or dropped together until the third stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope.llm.decontamination import drop_contaminated
from lakescope.llm.jaccard import drop_near_duplicates
from lakescope.llm.language import keep_identified, train_language_model
from lakescope.llm.mixing import mix_sources, replicate_documents
from lakescope.llm.queries import (
    CLASSIFIER_FOLDS,
    TOXICITY_THRESHOLD,
    assign_source_weights,
    is_held_out,
)
from lakescope.llm.toxicity import drop_toxic, train_toxicity
from lakescope.session import materialize
from lakescope.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language is more likely than all others combined. Texts without letters are dropped."""
    model = train_language_model(docs.filter(~is_held_out(CLASSIFIER_FOLDS)))
    return keep_identified(docs, model, MIN_LANGUAGE_SCORE)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses score as toxic. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(CLASSIFIER_FOLDS))
    return drop_toxic(docs, train_toxicity(docs, labels), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts without words are kept; null ids are dropped."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each, numbered in `copy`."""
    return replicate_documents(docs, mix_sources(docs, assign_source_weights(docs)))


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
