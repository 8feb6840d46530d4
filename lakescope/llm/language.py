"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013), on
shards whose states are averaged after every pass. Temperature scaling, fitted on held-out examples, then converts
the logits to calibrated probabilities (Guo et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from lakescope.llm.arrays import merge_counts, offsets, value_counts
from lakescope.llm.sampling import sample_ids
from lakescope.llm.text import ROW_BYTES, slice_batches
from lakescope.session import materialize, temporary_pins

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
CALIBRATION_FOLDS = 5
WINDOW = 1 << 21

# Limit the texts per slice so that a text index and a feature index fit together in 32 bits.
_SLICE_BYTES = ROW_BYTES << (32 - FEATURE_BITS)
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """Training hyperparameters. `alpha` and `beta` control the per-feature learning rate."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 2
    epochs_per_pass: int = 3
    batch_examples: int = 8
    shard_examples: int = 1000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. `weights` has a row per language and a column per `active` feature; other weights are 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of logits per text, and a mask of the texts that contain a letter."""
        columns = np.full(NUM_FEATURES, len(self.active))
        columns[self.active] = np.arange(len(self.active))
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        logits = np.zeros((len(texts), len(weights)))
        has_letter = np.zeros(len(texts), bool)
        offset = 0
        for batch in slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES):
            rows, features, values = _tf_idf(batch["text"], self.idf)
            batch_slice, feature_columns = (
                slice(offset, offset := offset + len(batch)),
                columns[features],
            )
            has_letter[batch_slice][rows] = True
            for language, language_weights in enumerate(weights):
                logits[batch_slice, language] = np.bincount(
                    rows, language_weights[feature_columns] * values, len(batch)
                )
        return logits, has_letter


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, language, score) for every row of `docs` (doc_id, text), predicted from the whole text.

    `score` is the calibrated probability of `language`; ties go to the name that sorts first. A text that is null
    or has no letters is `UNDETERMINED` with score 0, as is every text if the model has no languages.
    Duplicate rows and rows with a null id are each scored. Empty input gives empty output; other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", _predict_language(col("text"), model).alias("guess")
    )
    return predictions.select("doc_id", "guess.language", "guess.score")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Filter `docs` to rows that contain letters and score at least `min_score`, preserving all columns.

    If the model has no languages, there is no score to filter on, so every text with letters is kept.
    """
    prediction = _predict_language(col("text"), model)
    return docs.filter(
        prediction["score"] >= max(min_score, math.ulp(0))
        if model.languages
        else prediction["has_letter"]
    )


def train_language_model(
    docs: DataFrame, max_examples: int = 10_000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a language classifier on `docs` (doc_id, text, lang).

    Document frequencies are counted over all labelled texts. Weights and temperature are fitted on a uniform sample
    of `max_examples` ids, using their whole texts. Rows with a null id, text or language are ignored.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna()
    idf = _inverse_document_frequencies(labelled)
    with temporary_pins(docs.sparkSession):
        sample = labelled.join(sample_ids(labelled, max_examples), "doc_id")
        examples = materialize(
            sample.select("text", "lang").distinct().withColumn("lot", xxhash64("text"))
        )
        counts = dict(examples.groupBy("lang").count().collect())
        # Only hold out calibration data for languages with enough examples; the rest need all of theirs for training.
        holdout_languages = [
            language
            for language, count in counts.items()
            if count >= 4 * CALIBRATION_FOLDS
        ]
        is_holdout = (pmod(F.hash("lot"), lit(CALIBRATION_FOLDS)) == 0) & col(
            "lang"
        ).isin(holdout_languages)
        n_shards = math.ceil(sum(counts.values()) / ftrl.shard_examples)
        model = _fit(
            examples.filter(~is_holdout), tuple(sorted(counts)), idf, n_shards, ftrl
        )
        return replace(
            model, temperature=_fit_temperature(examples.filter(is_holdout), model)
        )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature, count) for the n-grams of a slice, normalised to lower-case letters and separators."""
    # Upper-casing first unifies letters that have two lower-case forms, such as sigma.
    lowered = pc.utf8_lower(pc.utf8_upper(texts)).fill_null("")
    characters = np.frombuffer(
        "".join(f" {text} " for text in lowered.to_pylist()).encode("utf-32-le"), "<U1"
    )
    starts = offsets(pc.utf8_length(lowered).to_numpy() + 2)[:-1]
    is_letter = np.strings.isalpha(characters)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts)
    code_points = (characters.view(np.uint32) * is_letter)[keep_mask]
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    # Count very long texts one window at a time.
    windows = (
        slice(start, start + WINDOW + MAX_NGRAM_LENGTH - 1)
        for start in range(0, len(code_points), WINDOW)
    )
    keys, counts = merge_counts(
        value_counts(_ngram_keys(code_points[window], row_bits[window]))
        for window in windows
    )
    return (
        (keys >> FEATURE_BITS).astype(np.intp),
        (keys & (NUM_FEATURES - 1)).astype(np.intp),
        counts,
    )


def _ngram_keys(code_points: np.ndarray, row_bits: np.ndarray) -> np.ndarray:
    """Return a bit-packed (text index, feature) key for each n-gram that starts in the first `WINDOW` code points."""
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]
        ) * _HASH_FACTOR
        is_ngram = (
            row_bits[offset:] == row_bits[: len(hashes)] if offset else code_points > 0
        )
        keys.append(
            (row_bits[offset:] | hashes >> (32 - FEATURE_BITS))[:WINDOW][
                is_ngram[:WINDOW]
            ]
        )
    return np.concatenate(keys)


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature, TF-IDF value), with logarithmic term frequencies and each text L2-normalised."""
    rows, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the total document count.
        frequencies = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            frequencies += np.bincount(
                _ngram_counts(batch["text"])[1], minlength=NUM_FEATURES + 1
            )
            frequencies[NUM_FEATURES] += len(batch)
        nonzero = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": nonzero, "texts": frequencies[nonzero]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES + 1
    )
    return (
        1 + np.log((1 + frequencies[NUM_FEATURES]) / (1 + frequencies[:NUM_FEATURES]))
    ).astype(np.float32)


def _fit(
    examples: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    n_shards: int,
    ftrl: FtrlParams,
) -> LanguageModel:
    state = pa.table(
        {
            "feature": pa.array([], pa.int64()),
            "language": pa.array([], pa.int64()),
            "z": [],
            "n": [],
        }
    )
    for _ in range(ftrl.passes if languages else 0):
        state = _train_epoch(examples, languages, idf, n_shards, ftrl, state)
    feature, language, z, n = (column.to_numpy() for column in state.columns)
    values = ftrl.weights(z.astype(float), n.astype(float))
    nonzero = np.flatnonzero(values)
    active, columns = np.unique(feature[nonzero], return_inverse=True)
    weights = np.zeros((len(languages), len(active)), np.float32)
    weights[language[nonzero], columns] = values[nonzero]
    return LanguageModel(languages, idf, active, weights)


def _train_epoch(
    examples: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    n_shards: int,
    ftrl: FtrlParams,
    state: pa.Table,
) -> pa.Table:
    """Train each shard starting from `state` and return the averaged FTRL state (feature, language, z, n)."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("lot", "ascending"), ("lang", "ascending")]
        ).combine_chunks()
        z, n = np.zeros((2, NUM_FEATURES, len(languages)))
        state_indices = state["feature"].to_numpy(), state["language"].to_numpy()
        z[state_indices], n[state_indices] = (
            state["z"].to_numpy(),
            state["n"].to_numpy(),
        )
        batches = list(_mini_batches(shard, languages, idf, ftrl.batch_examples))
        for features, inputs, labels in batches * ftrl.epochs_per_pass:
            old_z, old_n = z[features], n[features]
            weights = ftrl.weights(old_z, old_n)
            errors = _softmax(inputs @ weights)
            errors[np.arange(len(labels)), labels] -= 1
            gradient = inputs.T @ errors
            n[features] = new_n = old_n + gradient**2
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha * weights
            )
        nonzero = np.nonzero(n)
        return pa.table(
            {
                "feature": nonzero[0],
                "language": nonzero[1],
                "z": z[nonzero],
                "n": n[nonzero],
            }
        )

    sharded = (
        examples.withColumn("shard", pmod("lot", lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    shard_states = sharded.applyInArrow(
        train_shard, "feature long, language long, z double, n double"
    )
    # Sum as decimals so that the result does not depend on the order in which shards arrive.
    means = [
        (F.sum(col(name).cast("decimal(28,18)")).cast("double") / n_shards).alias(name)
        for name in "zn"
    ]
    return shard_states.groupBy("feature", "language").agg(*means).toArrow()


def _mini_batches(
    examples: pa.Table, languages: tuple[str, ...], idf: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (feature indices, dense TF-IDF matrix, label indices) for each mini-batch of up to `batch_size` examples."""
    for batch in slice_batches(examples.to_batches(), _SLICE_BYTES):
        rows, features, values = _tf_idf(batch["text"], idf)
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for start in range(0, len(batch), batch_size):
            batch_slice = slice(*np.searchsorted(rows, [start, start + batch_size]))
            unique_features, columns = np.unique(
                features[batch_slice], return_inverse=True
            )
            inputs = np.zeros(
                (min(batch_size, len(batch) - start), len(unique_features)), np.float32
            )
            inputs[rows[batch_slice] - start, columns] = values[batch_slice]
            yield unique_features, inputs, labels[start : start + batch_size]


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises log loss. Label smoothing stops perfect accuracy from driving it to 0."""
    temperatures = np.geomspace(0.1, 10, 81)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            logits, _ = model.logits(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            for temperature in temperatures:
                loss = (
                    np.logaddexp.reduce(logits / temperature, axis=1, keepdims=True)
                    - logits / temperature
                )
                label_loss = loss[np.arange(len(batch)), labels].sum()
                uniform_loss = loss.mean(axis=1).sum()
                yield pa.record_batch(
                    {
                        "t": [temperature],
                        "own": [label_loss],
                        "overall": [uniform_loss],
                        "n": [len(batch)],
                    }
                )

    partial_losses = examples.mapInArrow(
        compute_losses, "t double, own double, overall double, n long"
    )
    smoothed_loss = F.sum("own") + F.sum("overall") / F.sum("n")
    return min(
        partial_losses.groupBy("t").agg(smoothed_loss).collect(),
        key=lambda row: (row[1], row[0]),
        default=[1.0],
    )[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _predict_language(text: Column, model: LanguageModel) -> Column:
    @arrow_udf("language string, score double, has_letter boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        logits, has_letter = model.logits(texts)
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            probs[has_letter, 1:] = _softmax(logits[has_letter] / model.temperature)
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, probs.max(axis=1), has_letter], ["language", "score", "has_letter"]
        )

    return predict_language(text)
