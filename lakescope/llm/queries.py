"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from __future__ import annotations

import os
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, lit, transform, when

from lakescope.llm.decontamination import find_leaks
from lakescope.llm.jaccard import jaccard_join
from lakescope.llm.katz import score_texts, train_katz
from lakescope.llm.language import identify_languages, train_language_model
from lakescope.llm.main_text import extract_main_text
from lakescope.llm.mixing import mix_sources
from lakescope.llm.token_counts import count_tokens
from lakescope.llm.top_k import top_k
from lakescope.llm.toxicity import score_toxicity, train_toxicity
from lakescope.llm.url_rules import classify_urls
from lakescope.session import materialize, small_batches, spread
from lakescope.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
MAX_SOURCES = 100_000
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)


def is_held_out(num_folds: int) -> Column:
    """Return a boolean column marking documents in the one fold of `num_folds` that is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def assign_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with null last."""
    sources = [
        row.source
        for row in docs.select("source").distinct().limit(MAX_SOURCES + 1).collect()
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle(SOURCE_WEIGHTS),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs for parallelism.

    A table of a few megabytes is often a single row group, which would leave all but one core idle.
    """
    return spread(
        read_table(spark, data_dir, "documents"), "doc_id", small_per_core=2 << 20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and abusive clauses, using a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "clauses")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under `URL_RULES`, with the matching rule."""
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(pa.Table.from_pylist(URL_RULES)),
    )
    return verdicts.drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_source_weights(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_katz(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    with small_batches(spark):
        scored = materialize(score_texts(docs, model))
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, col("language").alias("lang_pred"), "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantising components to steps of 1/256."""

    def quantise(component: Column) -> Column:
        is_finite = F.abs(component) < float("inf")
        return when(is_finite, floor(component.cast("double") * 256))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", transform("embedding", quantise)
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
