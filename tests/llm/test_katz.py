import math
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lakescope.llm import arrays, katz, ngrams, queries
from lakescope.llm.katz import score_texts, train_katz
from lakescope.llm.ngrams import FIRST_HASHED_ID, Discounts, NGrams
from lakescope.session import SHUFFLE_CLEANUP_SETTING
from tests.helpers import collect_dicts, get_executed_plan, read_table_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff trigram model."""

    def __init__(self, texts, min_trigram_count):
        counts = Counter(word for text in texts for word in tokenize_words(text))
        self.mass = self.discounted(counts)
        masses = {
            END: max(len(texts), 1),
            UNKNOWN: max(counts.total() - sum(self.mass.values()), 1),
            **self.mass,
        }
        self.seen = defaultdict(
            dict,
            {
                (): {
                    token: mass / sum(masses.values()) for token, mass in masses.items()
                }
            },
        )
        for order, min_count in ((2, 1), (3, min_trigram_count)):
            ngram_counts = Counter(
                ngram[-order:] for text in texts for ngram in self.trigrams(text)
            )
            totals = Counter()
            masses_by_context = defaultdict(dict)
            for ngram, mass in self.discounted(ngram_counts).items():
                totals[ngram[:-1]] += ngram_counts[ngram]
                if ngram_counts[ngram] >= min_count:
                    masses_by_context[ngram[:-1]][ngram[-1]] = mass
            for context, token_masses in masses_by_context.items():
                total = totals[context] + (
                    sum(token_masses.values()) >= totals[context]
                )
                self.seen[context] = {
                    token: mass / total for token, mass in token_masses.items()
                }
        self.weight = cache(self.weight)

    @staticmethod
    def discounted(counts):
        discounts = Discounts.good_turing(Counter(counts.values()))
        return dict(zip(counts, discounts.apply(np.array([*counts.values()], int))))

    def trigrams(self, text):
        tokens = [
            START,
            START,
            *(word if word in self.mass else UNKNOWN for word in tokenize_words(text)),
            END,
        ]
        return zip(tokens, tokens[1:], tokens[2:])

    def weight(self, context):
        probs = self.seen[context]
        return (1 - sum(probs.values())) / (
            1 - sum(self.probability(context[1:], token) for token in probs)
        )

    def probability(self, context, token):
        return self.seen[context].get(token) or self.weight(context) * self.probability(
            context[1:], token
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:2], ngram[2]))
            for ngram in self.trigrams(text)
        )


def test_total_discount_equals_singleton_mass():
    count_freqs = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    factors = Discounts.good_turing(count_freqs).factors
    assert factors[1] == pytest.approx((0.6 - 0.27) / 0.73) and factors[6] == 1
    assert sum(
        n * count_freqs[n] * (1 - factors[n]) for n in count_freqs
    ) == pytest.approx(count_freqs[1])


@pytest.mark.parametrize("seen", [{}, {2: 50}, {1: 10, 2: 500, 3: 1}])
def test_discounts_fall_back_on_degenerate_counts(seen):
    assert Discounts.good_turing(seen).factors.tolist() == [1, 0.5, 1]


def test_packing_and_merging_preserve_keys(monkeypatch):
    monkeypatch.setattr(arrays, "MERGE_KEYS", 10)
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, FIRST_HASHED_ID, (3, 50))
    hashed_ids = FIRST_HASHED_ID + rng.integers(0, 40, (3, 50))
    words = np.where(rng.random((3, 50)) < 0.5, ranks, hashed_ids).astype(np.uint32)
    trigrams = NGrams(words, np.sort(rng.integers(0, 2**64, 40, np.uint64))).take(
        np.lexsort(words[::-1])
    )
    parts = [
        (NGrams.unpacked(trigrams.take(np.arange(n)).packed()), np.ones(n, int))
        for n in range(51)
    ]
    merged, counts = ngrams.merged(parts)
    assert (
        merged.words.tolist() == trigrams.words.tolist()
        and merged.hashes.tolist() == trigrams.hashes.tolist()
    )
    assert counts.tolist() == list(range(50, 0, -1))
    keys = np.sort(ranks[0])
    merged, counts = arrays.merge_counts((keys[:n], np.ones(n, int)) for n in range(51))
    assert merged.tolist() == keys.tolist() and counts.tolist() == list(
        range(50, 0, -1)
    )


@pytest.mark.parametrize(
    ("ranked_words", "min_count", "shard_tokens"), [(100_000, 1, 10**6), (200, 2, 2000)]
)
def test_scores_match_reference_model(spark, ranked_words, min_count, shard_tokens):
    train_rows = [
        (i, generate_text(i, i % 70) + " hot pair" * (i % 40)) for i in range(1, 400)
    ] + make_edge_case_documents()
    eval_rows = train_rows + [
        (i, f"{generate_text(i, 50, 9000)} unheard HOT pair") for i in range(400, 450)
    ]
    model = train_katz(
        documents(spark, train_rows), ranked_words, min_count, shard_tokens
    )
    reference = ReferenceKatzModel([text for _, text in train_rows], min_count)
    result = collect_dicts(score_texts(documents(spark, eval_rows), model))
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in eval_rows
    )
    expected = {doc_id: reference.score(text) for doc_id, text in eval_rows}
    assert {row["doc_id"]: row["score"] for row in result} == pytest.approx(expected)
    for context in [
        (START, START),
        ("hot", "pair"),
        ("pair", "hot"),
        ("w1", UNKNOWN),
        (UNKNOWN, "w2"),
        ("w3", "w1"),
    ]:
        assert sum(
            reference.probability(context, token) for token in reference.seen[()]
        ) == pytest.approx(1)


def test_unranked_words_have_distinct_ngrams(spark):
    prefix = "x" * 300
    train_texts = ["red apple", "blue sky", f"{prefix}a {prefix}b"] * 7
    eval_texts = [
        "red apple",
        "red sky",
        f"{prefix}a {prefix}b",
        f"{prefix}b {prefix}a",
    ]
    model = train_katz(
        documents(spark, list(enumerate(train_texts))), ranked_words=0, shard_tokens=10
    )
    result = collect_by_id(
        score_texts(documents(spark, list(enumerate(eval_texts))), model)
    )
    scores = [result[doc_id]["score"] for doc_id in range(len(eval_texts))]
    assert scores == pytest.approx(
        list(map(ReferenceKatzModel(train_texts, 1).score, eval_texts))
    )
    assert scores[0] > scores[1] and scores[2] > scores[3]


def test_singleton_trigrams_are_not_pruned_by_default(spark):
    train_texts = ["a b c", "d b e"]
    eval_texts = ["a b c", "a b e", "a b"]
    model = train_katz(documents(spark, list(enumerate(train_texts))))
    result = collect_by_id(
        score_texts(documents(spark, list(enumerate(eval_texts))), model)
    )
    scores = [result[doc_id]["score"] for doc_id in range(len(eval_texts))]
    assert scores == pytest.approx(
        list(map(ReferenceKatzModel(train_texts, 1).score, eval_texts))
    )
    assert scores != pytest.approx(
        list(map(ReferenceKatzModel(train_texts, 2).score, eval_texts))
    )


@pytest.mark.parametrize("highest", [3, 1 << 25, FIRST_HASHED_ID])
def test_sort_order_matches_lexsort_for_any_word_id_width(highest):
    rng = np.random.default_rng(0)
    word_ids = np.append(rng.integers(0, highest, 5), [0, highest - 1])
    words = rng.choice(
        np.append(word_ids, word_ids + FIRST_HASHED_ID), (3, 3000)
    ).astype(np.uint32)
    assert ngrams.sort_order(words).tolist() == np.lexsort(words[::-1]).tolist()


@pytest.mark.parametrize("size", [0, 32, 33, 64, 1000])
def test_sorted_key_lookup_handles_boundaries(size):
    keys = np.arange(size) * 2
    lookup_keys = np.arange(-2, 2 * size + 2)
    found, positions = ngrams.SortedKeys(keys).find(lookup_keys)
    assert lookup_keys[found].tolist() == keys.tolist() and positions.tolist() == list(
        range(size)
    )


@pytest.mark.parametrize("ranked_words", [0, 30])
def test_words_and_ngrams_are_counted_in_one_pass(spark, ranked_words):
    train_rows = [(i, generate_text(i, 40)) for i in range(30)]
    eval_rows = [
        *train_rows,
        (-(2**63), generate_text(50, 200)),
        (2**63 - 1, "unheard"),
        (None, "w1 W1 unheard"),
        (99, None),
    ]
    model = train_katz(documents(spark, train_rows), ranked_words, shard_tokens=300)
    result = score_texts(documents(spark, eval_rows), model)
    assert get_executed_plan(result).count("MapInArrow") == 2
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize_words(text), END]
    )
    reference = ReferenceKatzModel([text for _, text in train_rows], 1)
    rows = collect_by_id(result)
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), END]]
        base_score = sum(
            math.log10((n + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for n in token_counts
        )
        expected = [
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            base_score,
            reference.score(text),
        ]
        assert list(rows[doc_id].values()) == pytest.approx(expected)


def test_training_cleans_up_large_shuffle_files(spark, tmp_path):
    def list_shuffle_files():
        files = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return {
            path for path in files.mkString("\n").split("\n") if path.endswith(".data")
        }

    def get_remaining_bytes():
        return sum(
            spark._jvm.java.io.File(path).length()
            for path in list_shuffle_files() - existing_files
        )

    documents(
        spark, [(i, generate_text(i, 500, 10**6)) for i in range(100)]
    ).write.parquet(str(tmp_path / "texts"))
    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    train_katz(spark.read.parquet(str(tmp_path / "texts")))
    deadline = time.monotonic() + 10
    while get_remaining_bytes() >= 20_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        get_remaining_bytes() < 20_000
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_backoff_peak_memory_stays_close_to_model_size():
    indices = np.arange(2_000_000, dtype=np.uint32)
    words = np.stack([indices // 2, indices % 1000])
    counts = np.ones(len(indices), np.int64)
    unigrams = ngrams.Unigrams(np.full(1000, 0.001), np.empty(0))
    tracemalloc.start()
    try:
        model = ngrams.Backoff(words, counts, Discounts.good_turing({}), unigrams)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.3 * current_bytes
    assert (model.probability(words) == 0.25).all()


@pytest.mark.parametrize("min_count", [1, 3, 1000])
def test_probabilities_are_independent_of_batch_size(monkeypatch, min_count):
    rng = np.random.default_rng(0)
    hashes = np.arange(5, dtype=np.uint64)
    word_ids = np.append(np.arange(6), FIRST_HASHED_ID + np.arange(5)).astype(np.uint32)
    train_parts = rng.choice(word_ids[1:], (2, 3, 700))
    eval_words = rng.choice(word_ids, (3, 2000))
    unigrams = ngrams.Unigrams(np.full(6, 1 / 11), np.full(5, 1 / 11))
    discounts = Discounts.good_turing({})

    def compute_probabilities():
        trigrams, counts = ngrams.summed(
            [(NGrams(words, hashes), np.ones(700, int)) for words in train_parts]
        )
        bigrams, bigram_counts = ngrams.count_suffix_bigrams(trigrams, counts)
        lower_order = ngrams.Backoff(bigrams.words, bigram_counts, discounts, unigrams)
        return (
            ngrams.Backoff(trigrams.words, counts, discounts, lower_order, min_count)
            .probability(eval_words)
            .tolist()
        )

    single_batch_probs = compute_probabilities()
    monkeypatch.setattr(ngrams, "GRAMS_AT_ONCE", 5)
    assert compute_probabilities() == single_batch_probs


@pytest.mark.parametrize("copies", [200, 300])
def test_counts_near_uint8_limit_do_not_overflow(spark, copies):
    texts = ["a x c", "b x c", "b x d"]
    model = train_katz(
        documents(spark, list(enumerate(texts[:2] * copies))).coalesce(1),
        ranked_words=0,
    )
    result = collect_by_id(score_texts(documents(spark, list(enumerate(texts))), model))
    scores = [result[doc_id]["score"] for doc_id in range(len(texts))]
    assert scores == pytest.approx(
        list(map(ReferenceKatzModel(texts[:2] * copies, 1).score, texts))
    )


def test_query_limits_arrow_batch_size_for_large_rows(spark, tmp_path, monkeypatch):
    def measure_batches(batches):
        return (pa.record_batch({"score": [batch.nbytes]}) for batch in batches)

    def fake_score_texts(docs, model):
        sizes = (
            spark.range(0, 100, 1, 1)
            .selectExpr("repeat('x', 200000)")
            .mapInArrow(measure_batches, "score long")
        )
        return sizes.selectExpr(
            "0 doc_id", "0 n_tokens", "0 n_known", "0 base_score", "score"
        )

    documents(spark, [(1, "a b")]).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "score_texts", fake_score_texts)
    batch_sizes = [
        row["score"]
        for row in collect_dicts(queries.language_model_scores(spark, str(tmp_path)))
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 4_000_000
    assert fake_score_texts(None, None).count() == 1


@pytest.mark.parametrize(
    ("limit", "lengths"), [(1, [3, 3, 3, 1]), (40, [6, 4]), (1000, [10])]
)
def test_coalescing_small_batches_preserves_rows(monkeypatch, limit, lengths):
    monkeypatch.setattr(katz, "JOINED_BYTES", limit)
    table = pa.table({"doc_id": range(10)})
    coalesced = list(katz._coalesce_batches(table.to_batches(3)))
    assert (
        list(map(len, coalesced)) == lengths
        and pa.Table.from_batches(coalesced) == table
    )


def test_empty_tables(spark):
    model = train_katz(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    (row,) = collect_dicts(score_texts(documents(spark, [(1, "a b")]), model))
    assert row == pytest.approx(
        {
            "doc_id": 1,
            "n_tokens": 3,
            "n_known": 0,
            "base_score": 0,
            "score": math.log10(1 / 8),
        }
    )


def test_language_model_scores_query(spark, sample_dir):
    tokens = {
        row["doc_id"]: [*tokenize_words(row["text"]), END]
        for row in read_table_rows(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    result = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert result.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected = [
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            base_score,
        ]
        assert list(result[doc_id].values())[:6] == pytest.approx(expected)
    assert (
        sum(
            result[doc_id]["score"] - result[doc_id]["base_score"]
            for doc_id in held_out
        )
        > 0
    )
