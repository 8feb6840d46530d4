"""Toxicity scoring with a weighted finite-state grammar. The insult lexicon and calibration are learned from labels."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_distinct,
    desc,
    exp,
    explode,
    left,
    length,
    lit,
    log1p,
    when,
)

from lakescope.llm.arrays import groups
from lakescope.llm.sampling import sample_ids
from lakescope.llm.text import slice_batches
from lakescope.llm.toxic_grammar import (
    STEM_LENGTHS,
    WORD_PATTERN,
    Lexicon,
    find_abusive_clauses,
    build_grammar,
    normalize_text,
)
from lakescope.session import materialize, temporary_pins

# Minimum fraction of an entry's occurrences in toxic examples to learn it as a slight or an insult, respectively.
MIN_PRECISION = 0.7
INSULT_PRECISION = 0.99
# Minimum log-likelihood ratio for a new entry (on the order of 100,000 are tested) and for a known slight.
MIN_NEW_ENTRY_SUPPORT = 12
MIN_SLIGHT_SUPPORT = 4
# A toxic example with this many known insults is covered and no longer supports adding new entries.
MIN_COVERING_HITS = 2
PRIOR_STRENGTH = 0.05

_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the logistic regression coefficients (`scale`) that map clauses to toxicity log-odds.

    `scale` holds the intercept followed by one coefficient per feature: the probability that any clause is abusive,
    the log of the total clause weight, and the log of the weight per thousand characters.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    scale: tuple[float, ...] = (-4.0, 8.0, 0.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, clauses) for every row of `docs` (doc_id, text).

    `clauses` holds the start, end and weight of every clause in the full text that the grammar matches. `score`
    ranges from 0 to 1 and increases with their weights. Null or empty texts score the same as texts with no matches.
    Duplicate rows and rows with a null id each get a score. Empty input produces empty output; other columns are
    ignored.
    """
    matched = docs.select(
        "doc_id", _match_grammar(col("text"), model.lexicon).alias("match")
    )
    return matched.select(
        "doc_id", _score(col("match"), model).alias("score"), "match.clauses"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` whose toxicity score is below `threshold`, keeping all columns."""
    return docs.filter(
        _score(_match_grammar(col("text"), model.lexicon), model) < threshold
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 2000,
) -> ToxicityModel:
    """Train a model on a uniform sample of up to `max_examples` documents from `labels` (doc_id, toxic).

    Extends the seed lexicon with up to `max_entries` words and stems in any language, then fits the coefficients
    by logistic regression. Null ids, labels and texts are ignored; if an id has several labels, the highest is
    used. Returns the untrained `ToxicityModel()` unless the examples include both classes.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = labels.join(sample_ids(labels, max_examples), "doc_id")
    deduplicated_labels = sampled_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    with temporary_pins(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", "text")
            .dropna()
            .join(broadcast(deduplicated_labels), "doc_id")
        )
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        lexicon = _learn_lexicon(examples, max_entries)
        matched = examples.select(
            _match_grammar(col("text"), lexicon).alias("match"), "toxic"
        )
        histogram = (
            matched.groupBy(
                *[F.round(feature, 2) for feature in _match_features(col("match"))],
                "toxic",
            )
            .count()
            .collect()
        )
    return ToxicityModel(lexicon, _fit_scale(np.array(sorted(histogram), float)))


def _match_grammar(text: Column, lexicon: Lexicon) -> Column:
    transducer = build_grammar()
    trigger_pattern = lexicon.trigger_pattern()

    @arrow_udf("clauses array<struct<start int, end int, weight double>>, length int")
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = lru_cache(1 << 17)(lexicon.classify)
        for texts in batches:
            clauses = [[] for _ in range(len(texts))]
            # Prefilter with a regex: every arc weight is zero unless the text contains a harmful word.
            may_match = pc.match_substring_regex(
                texts, trigger_pattern, ignore_case=True
            )
            for row in pc.indices_nonzero(may_match).to_pylist():
                clauses[row] += find_abusive_clauses(
                    texts[row].as_py(), classify, transducer
                )
            lengths = pc.utf8_length(texts).fill_null(0).cast(pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(clauses, _CLAUSES_TYPE), lengths], ["clauses", "length"]
            )

    return match_clauses(text)


def _match_features(match: Column) -> list[Column]:
    weight = aggregate(match["clauses"]["weight"], lit(0.0), lambda acc, x: acc + x)
    return [
        1 - exp(-weight),
        log1p(weight),
        log1p(weight / (1 + match["length"] / 1000)),
    ]


def _score(match: Column, model: ToxicityModel) -> Column:
    intercept, *coefs = model.scale
    return 1 / (
        1
        + exp(
            -intercept
            - sum(
                feature * coef for feature, coef in zip(_match_features(match), coefs)
            )
        )
    )


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice word counts for clean texts, and a row with a context hash per word occurrence in toxic texts."""
    schema = pa.schema(
        {
            "word": pa.string(),
            "clean": pa.int64(),
            "doc_id": pa.int64(),
            "setting": pa.int64(),
        }
    )
    for batch in slice_batches(batches, 1 << 20):
        clean_counts, rows = Counter(), []
        for example in batch.to_pylist():
            words = re.findall(WORD_PATTERN, normalize_text(example["text"]))
            if not example["toxic"]:
                clean_counts.update(words)
                continue
            for prev_word, word, next_word in zip(
                ["", *words], words, [*words[1:], ""]
            ):
                rows.append(
                    (
                        word,
                        0,
                        example["doc_id"],
                        zlib.crc32(f"{prev_word} {next_word}".encode()),
                    )
                )
        rows += [(word, count, None, None) for word, count in clean_counts.items()]
        if rows:
            yield pa.record_batch([list(column) for column in zip(*rows)], schema)


def _learn_lexicon(examples: DataFrame, max_entries: int) -> Lexicon:
    """Extend the seed lexicon with words and stems that occur mostly in toxic examples.

    Toxic occurrences are deduplicated by context (previous and next word), so that duplicates of a toxic text do not
    make its harmless words look toxic.
    """
    occurrences = materialize(
        examples.mapInArrow(
            _word_uses, "word string, clean long, doc_id long, setting long"
        )
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("clean").alias("clean"), count_distinct("setting").alias("toxic")
        )
    )
    total_clean, total_toxic = word_counts.agg(F.sum("clean"), F.sum("toxic")).first()
    seed_lexicon = Lexicon()
    if not (total_clean and total_toxic):
        return seed_lexicon

    # An entry is either a whole word or a stem with a trailing "*".
    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    ]
    entry = explode(array_compact(array("word", *stems))).alias("entry")
    n_toxic = F.sum("toxic")
    n_clean = F.sum("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    llr = n_toxic * math.log(MIN_PRECISION / base_rate) + n_clean * math.log(
        (1 - MIN_PRECISION) / (1 - base_rate)
    )
    slights = [
        word
        for word, word_class in seed_lexicon.words.items()
        if word_class == "slight"
    ]
    min_support = when(col("entry").isin(slights), MIN_SLIGHT_SUPPORT).otherwise(
        MIN_NEW_ENTRY_SUPPORT
    )
    candidates = (
        word_counts.select(entry, "toxic", "clean")
        .groupBy("entry")
        .agg(llr.alias("evidence"), (n_toxic / (n_toxic + n_clean)).alias("precision"))
        .filter((col("precision") >= MIN_PRECISION) & (col("evidence") >= min_support))
        .orderBy(
            desc("evidence"), col("entry").endswith("*"), -length("entry"), "entry"
        )
        .limit(max_entries)
    )
    if not (ranked_entries := candidates.collect()):
        return seed_lexicon
    entry_ranks = pa.table(
        {
            "entry": [row.entry for row in ranked_entries],
            "place": range(len(ranked_entries)),
        }
    )
    entry_ranks = examples.sparkSession.createDataFrame(entry_ranks)
    hits = (
        occurrences.filter("doc_id IS NOT NULL")
        .select(entry, "doc_id")
        .join(broadcast(entry_ranks), "entry")
    )
    return _greedy_cover(
        seed_lexicon, ranked_entries, hits.groupBy("place", "doc_id").count().toArrow()
    )


def _greedy_cover(
    seed_lexicon: Lexicon, ranked_entries: list[Row], hits: pa.Table
) -> Lexicon:
    """Greedily add the `ranked_entries` that occur in multiple toxic examples, at least one not yet covered.

    `hits` (place, doc_id, count) has at most one row per entry and sampled example; `place` is the entry's rank.
    """
    doc_ids, doc_indices = np.unique(hits["doc_id"].to_numpy(), return_inverse=True)
    counts = hits["count"].to_numpy()
    coverage = np.zeros(len(doc_ids), np.int32)
    selected_gains = {}
    words, stems = dict(seed_lexicon.words), {}
    for rank, hit_rows in groups(hits["place"].to_numpy()):
        entry = ranked_entries[rank].entry
        precision = ranked_entries[rank].precision
        n_hits = counts[hit_rows].sum()
        term, is_stem = entry.removesuffix("*"), entry.endswith("*")
        is_seed = words.get(entry) in ("insult", "slight")
        if is_seed and precision >= INSULT_PRECISION:
            words[entry] = "insult"
        if entry.startswith(tuple(stems)):
            continue
        # A stem's marginal gain excludes occurrences already covered by longer entries.
        gain = np.bincount(
            doc_indices[hit_rows], counts[hit_rows], len(doc_ids)
        ).astype(np.int32)
        gain -= sum(
            prev_gain
            for prev_entry, prev_gain in selected_gains.items()
            if is_stem and prev_entry.startswith(term)
        )
        should_add = (
            np.count_nonzero(gain) > 1
            and gain[coverage < MIN_COVERING_HITS].any()
            and entry not in words
        )
        if should_add:
            is_insult = precision * n_hits / (n_hits + 1) >= INSULT_PRECISION
            (stems if is_stem else words)[term] = "insult" if is_insult else "slight"
        if is_seed or should_add:
            coverage += gain
            selected_gains[entry] = gain
    return Lexicon(words, stems)


def _fit_scale(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression coefficients to rows of (features..., label, count).

    Feature coefficients are constrained to be non-negative, and the fit is L2-regularized toward the untrained model.
    """
    *features, labels, counts = histogram.T
    inputs = np.column_stack([np.ones_like(labels), *features])
    prior = np.array(ToxicityModel.scale)
    lower_bounds = np.array([-np.inf, *[0] * len(features)])
    coefs = prior.copy()
    for _ in range(200):
        predicted = 1 / (1 + np.exp(-inputs @ coefs))
        gradient = inputs.T @ (counts * (predicted - labels)) + PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + PRIOR_STRENGTH * np.eye(len(coefs))
        is_free = (coefs > lower_bounds) | (gradient < 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefs[is_free] = np.maximum(
            coefs[is_free] - step / max(1, np.abs(step).sum()), lower_bounds[is_free]
        )
    return tuple(coefs.tolist())
