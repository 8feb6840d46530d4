"""A trigram language model with Katz backoff (Katz, 1987), trained and evaluated in shards.

N-grams are sharded by the last word of their context, which co-locates each with everything it backs off to. Weight
normalisation and the backoff recursion therefore run within one task. A word too frequent for one shard is split by
trigram context across a family of shards. Each occurrence of a word is followed by exactly one token, so a shard can
also derive its words' counts, and texts are scored in one pass without a join to the vocabulary.

Every training word is identified by its 64-bit hash, both in contexts and as the predicted word; the most frequent are
stored as frequency ranks. Probabilities sum to one over all training words, the end token and one unknown word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    transform,
)

from lakescope.llm import ngrams
from lakescope.llm.arrays import (
    find,
    groups,
    offsets,
    pack,
    run_starts,
    splitmix64_mix,
    sum_counts,
    value_counts,
    unpack,
)
from lakescope.llm.ngrams import FIRST_HASHED_ID, Backoff, Discounts, NGrams, Unigrams
from lakescope.llm.term_tables import (
    ROW_KEY,
    merge_partial_sums,
    commonest,
    count_of_counts,
    count_terms,
    with_row_key,
)
from lakescope.llm.text import SLICE_BYTES, Terms, lower_words, slice_batches
from lakescope.session import materialize, small_batches, temporary_shuffles

# `UNRANKED` is not a token. It is the layout entry across whose shards the unranked words are hash-partitioned.
START, END, UNRANKED, FIRST_RANK = range(4)
MIN_SHARDS = 32
MIN_SHARD_TOKENS = 50_000
RARE_COUNT_THRESHOLD = 100
JOINED_BYTES = 4 * SLICE_BYTES

_BIGRAMS_SCHEMA = (
    "bigrams array<binary>, bigram_counts binary, bigram_spectrum array<long>"
)
_COUNTS_SCHEMA = (
    "shard long, family long, tokens long, trigrams array<binary>, trigram_counts binary, "
    f"trigram_spectrum array<long>, {_BIGRAMS_SCHEMA}"
)
_LOOKUP_SCHEMA = "route long, grams array<binary>, askers binary, documents array<binary>, sums binary"
_PARTIAL_SCORES_SCHEMA = "doc_id long, checksum int, copies long, n_terms long, known long, base_score double, score double"


@dataclass(frozen=True)
class ShardLayout:
    """The word-to-shard mapping: ranked words' sorted `hashes` and `ranks`, and each rank's first shard and shard count."""

    hashes: np.ndarray
    ranks: np.ndarray
    first_shard: np.ndarray
    shard_count: np.ndarray

    @classmethod
    def balanced(
        cls, words: pa.ChunkedArray, counts: np.ndarray, capacity: int
    ) -> ShardLayout:
        """Build a layout of about `capacity` tokens per shard. Less frequent words share a shard with adjacent ranks."""
        shard_count = np.maximum(1, -(-counts // capacity))
        is_split = shard_count > 1
        first_shard = offsets(np.where(is_split, 0, counts))[:-1] // capacity
        first_shard[is_split] = (
            first_shard[-1] + 1 + offsets(shard_count[is_split])[:-1]
        )
        hashes, indices = np.unique(_hashes(words.combine_chunks()), return_index=True)
        return cls(
            hashes, indices.astype(np.uint32) + FIRST_RANK, first_shard, shard_count
        )

    @property
    def shards(self) -> int:
        return int((self.first_shard + self.shard_count).max())

    def family_of(self, shard: int) -> int | None:
        """Return the first shard of the split word that `shard` belongs to, or None if it holds unsplit words."""
        starts = self.first_shard[(self.shard_count > 1) & (self.first_shard <= shard)]
        return (
            int(starts.max())
            if len(starts) and starts.max() != self.first_shard[UNRANKED]
            else None
        )

    def shard_of(self, trigrams: NGrams) -> np.ndarray:
        entry = np.where(
            trigrams.words[0] < FIRST_HASHED_ID, trigrams.words[0], UNRANKED
        ).astype(np.intp)
        shards = self.first_shard[entry]
        split_indices = np.flatnonzero((self.shard_count > 1)[entry])
        contexts = NGrams(
            trigrams.words[:2].take(split_indices, axis=1), trigrams.hashes
        )
        entry = entry[split_indices]
        partition_keys = np.where(
            entry == UNRANKED, contexts.identities(0), contexts.identities(1)
        )
        shards[split_indices] += (
            splitmix64_mix(partition_keys).view(np.int64) % self.shard_count[entry]
        )
        return shards

    def trigrams(self, texts: pa.Array) -> tuple[NGrams, np.ndarray]:
        """Return the trigram ending at each token of `texts`, and the index of the text it came from."""
        terms = lower_words(texts)
        hashes, inverse = np.unique(_hashes(terms.vocabulary), return_inverse=True)
        is_ranked, positions = find(self.hashes, hashes)
        word_ids = (np.cumsum(~is_ranked) - 1 + FIRST_HASHED_ID).astype(np.uint32)
        word_ids[is_ranked] = self.ranks[positions]
        hashes = hashes[~is_ranked]
        word_ids = word_ids[inverse]
        history = [np.insert(word_ids[terms.codes], offsets(terms.lengths)[1:], END)]
        for _ in range(2):
            history.append(np.roll(history[-1], 1))
            history[-1][offsets(terms.lengths + 1)[:-1]] = START
        return NGrams(np.stack([*history[1:], history[0]]), hashes), np.repeat(
            np.arange(len(texts)), terms.lengths + 1
        )


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to probabilities. `discounts` covers unigrams, bigrams and trigrams, in order."""

    discounts: tuple[Discounts, Discounts, Discounts]
    min_trigram_count: int
    ranked_masses: np.ndarray
    unknown_mass: float
    total_mass: float


@dataclass(frozen=True)
class KatzModel:
    """A trained model: tables in shared storage, plus bounded-size state that is shipped to every task.

    Each shard has up to three rows in `shards`: its trigrams, its family's bigrams, and the counts of the unranked
    words that end those n-grams.
    """

    word_counts: DataFrame
    shards: DataFrame
    spectrum: Mapping[int, int]
    texts: int
    ranked_counts: np.ndarray
    shard_tokens: int
    layout: ShardLayout
    smoothing: Smoothing

    @property
    def train_tokens(self) -> int:
        return (
            sum(count * n_words for count, n_words in self.spectrum.items())
            + self.texts
        )


def train_katz(
    docs: DataFrame,
    ranked_words: int = 1 << 18,
    min_trigram_count: int = 1,
    shard_tokens: int = 4_000_000,
) -> KatzModel:
    """Train a model on all texts in `docs` (doc_id, text), each tokenised as lower-cased words plus an end token.

    Every n-gram is scored by its own discounted count unless `min_trigram_count` is raised: trigrams below that cutoff
    only contribute to the discounts and totals, and all of their mass goes to the backoff. Up to `ranked_words` of the
    most frequent words are shipped to every task to balance the shards, and `shard_tokens` limits the shard size.
    Neither of these two affects the results.

    Null texts are treated as empty, and duplicate rows are counted each time. With empty input, every word is unknown.
    """
    n_texts = docs.count()
    with temporary_shuffles(docs.sparkSession):
        word_counts = materialize(count_terms(docs, lower_words))
    spectrum = count_of_counts(word_counts)
    top_words = commonest(word_counts, spectrum, ranked_words)

    counts, n_words = (
        np.array(list(values), np.int64)
        for values in (spectrum.keys(), spectrum.values())
    )
    ranked_counts = top_words["occurrences"].to_numpy()
    word_discounts = Discounts.good_turing(spectrum)
    n_tokens = int(counts @ n_words)
    discounted_mass = math.fsum(word_discounts.apply(counts) * n_words)
    unknown_mass = max(n_tokens - discounted_mass, 1.0)
    total_mass = discounted_mass + unknown_mass + max(n_texts, 1)
    ranked_masses = np.concatenate(
        [[0, max(n_texts, 1), 0], word_discounts.apply(ranked_counts)]
    )

    capacity = min(shard_tokens, max(n_tokens // MIN_SHARDS, MIN_SHARD_TOKENS))
    # Nearly every occurrence of a rare word also adds a new bigram and context, so it needs twice the shard space.
    loads = np.where(ranked_counts < RARE_COUNT_THRESHOLD, 2, 1) * ranked_counts
    context_loads = np.concatenate(
        [[n_texts, 0, 2 * (n_tokens - ranked_counts.sum())], loads]
    )
    layout = ShardLayout.balanced(top_words["term"], context_loads, capacity)

    with temporary_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        shards, *discounts = _count_ngrams(docs, layout, word_counts)
    return KatzModel(
        word_counts=word_counts,
        shards=shards,
        spectrum=spectrum,
        texts=n_texts,
        ranked_counts=ranked_counts,
        shard_tokens=shard_tokens,
        layout=layout,
        smoothing=Smoothing(
            (word_discounts, *discounts),
            min_trigram_count,
            ranked_masses,
            unknown_mass,
            total_mass,
        ),
    )


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every row of `docs` (doc_id, text).

    `score` is the log10 probability of the whole text, including the end token. `base_score` is the same under a
    unigram baseline with add-0.5 smoothing, and `n_known` counts the tokens seen in training.
    A null or empty text consists of only the end token. Duplicate rows and rows with a null id are each scored.
    Empty input gives empty output; other columns are ignored. Compute the result inside `small_batches` to minimise
    executor memory.
    """
    base_total = model.train_tokens + 0.5 * (
        sum(model.spectrum.values()) + bool(model.texts) + 1
    )
    smoothing = model.smoothing
    return merge_partial_sums(_compute_partial_scores(docs, model, base_total)).select(
        "doc_id",
        (col("n_terms") + 1).alias("n_tokens"),
        (col("known") + int(model.texts > 0)).alias("n_known"),
        (col("base_score") + math.log10((model.texts + 0.5) / base_total)).alias(
            "base_score"
        ),
        (
            col("score")
            + math.log10(smoothing.ranked_masses[END] / smoothing.total_mass)
        ).alias("score"),
    )


def _hashes(words: pa.Array) -> np.ndarray:
    return Terms(words, np.arange(len(words)), np.array([len(words)])).hashes()


def _count_ngrams(
    docs: DataFrame, layout: ShardLayout, word_counts: DataFrame
) -> tuple[DataFrame, Discounts, Discounts]:
    """Count n-grams by shard and return the `KatzModel.shards` table with the bigram and trigram discounts."""

    def shard_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(_coalesce_batches(batches)):
            grams, rows = layout.trigrams(batch["text"])
            grams, counts = ngrams.summed([(grams, np.ones_like(rows))])
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "trigrams": grams.take(indices).packed(),
                        "trigram_counts": pack(counts[indices]),
                    }
                    for shard, indices in groups(layout.shard_of(grams))
                ]
            )

    def count_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        grams, counts = _merge(batches, "trigram")
        shard = key[0].as_py()
        family = layout.family_of(shard)
        row = {
            "shard": [shard],
            "family": pa.array([family], pa.int64()),
            "tokens": [counts.sum()],
        }
        row |= _columns("trigram", grams, counts) | _columns(
            "bigram", *ngrams.count_suffix_bigrams(grams, counts)
        )
        if family is None:
            # Bigrams of unsplit words can be derived from the shard's own trigrams.
            row |= {
                "bigrams": pa.nulls(1, pa.list_(pa.binary())),
                "bigram_counts": pa.nulls(1, pa.binary()),
            }
        yield pa.record_batch(row)

    def count_family(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "family": [key[0].as_py()],
                **_columns("bigram", *_merge(batches, "bigram")),
            }
        )

    partials = (
        with_row_key(docs)
        .select("text")
        .mapInArrow(
            shard_trigrams, "shard long, trigrams array<binary>, trigram_counts binary"
        )
    )
    shard_counts = materialize(
        partials.repartition(layout.shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_shard, _COUNTS_SCHEMA)
    )
    unsplit = shard_counts.filter("family IS NULL")
    split = shard_counts.filter("family IS NOT NULL")
    # Every shard of a frequent word needs all of its bigrams, of which there is at most one per distinct word.
    partial_bigrams = split.select("family", "bigrams", "bigram_counts")
    families = materialize(
        partial_bigrams.groupBy("family").applyInArrow(
            count_family, f"family long, {_BIGRAMS_SCHEMA}"
        )
    )

    # A shard of unsplit words forms its own family.
    family_shards = shard_counts.select(
        "shard", "tokens", coalesce("family", "shard").alias("family")
    )
    tables = families.select("family", col("bigrams").alias("grams")).union(
        unsplit.select("shard", "trigrams")
    )
    shards = shard_counts.select("shard", "tokens", "trigrams", "trigram_counts")
    for family_df in (
        families.drop("bigram_spectrum"),
        materialize(_follower_counts(tables, word_counts)),
    ):
        shards = shards.unionByName(
            family_df.join(broadcast(family_shards), "family"), allowMissingColumns=True
        )
    return (
        shards.drop("family"),
        _estimate_discounts(
            unsplit.select("bigram_spectrum").union(families.select("bigram_spectrum"))
        ),
        _estimate_discounts(shard_counts.select("trigram_spectrum")),
    )


def _follower_counts(tables: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return (family, follower_counts): the corpus frequency of each of the `ngrams.followers` of a family's `grams`."""

    def extract_followers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams = NGrams.unpacked(row["grams"])
            hashes = grams.hashes[ngrams.followers(grams.words)].view(np.int64)
            yield pa.record_batch(
                {"family": np.full(len(hashes), row["family"]), "hash": hashes}
            )

    def hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "hash": _hashes(batch["term"]).view(np.int64),
                    "occurrences": batch["occurrences"],
                }
            )

    def pack_counts(group: pa.Table) -> pa.Table:
        _, counts = sum_counts(
            [
                (
                    group["hash"].to_numpy().view(np.uint64),
                    group["occurrences"].to_numpy(),
                )
            ]
        )
        return pa.table(
            {"family": group["family"][:1], "follower_counts": [pack(counts)]}
        )

    counts_by_hash = word_counts.mapInArrow(hash_terms, "hash long, occurrences long")
    followers = tables.mapInArrow(extract_followers, "family long, hash long").join(
        counts_by_hash.hint("merge"), "hash"
    )
    return followers.groupBy("family").applyInArrow(
        pack_counts, "family long, follower_counts binary"
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches of texts. Each slice sends a row to every shard, so slices should be full."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= JOINED_BYTES:
            combined = pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer[0]


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. A worker would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _unpack_ngram_counts(row: Mapping, order: str) -> tuple[NGrams, np.ndarray]:
    """Unpack a row's n-grams and counts, downcasting the counts to the smallest dtype that fits."""
    counts = unpack(row[f"{order}_counts"], np.int64)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    return NGrams.unpacked(row[f"{order}s"]), counts


def _merge(batches: Iterable[pa.RecordBatch], order: str) -> tuple[NGrams, np.ndarray]:
    _release_memory()
    grams, counts = ngrams.merged(
        _unpack_ngram_counts(row, order) for row in _rows(batches)
    )
    return grams, counts.astype(np.int64, copy=False)


def _columns(order: str, grams: NGrams, counts: np.ndarray) -> dict[str, list]:
    return {
        f"{order}s": [grams.packed()],
        f"{order}_counts": [pack(counts)],
        f"{order}_spectrum": [ngrams.spectrum(counts)],
    }


def _estimate_discounts(spectra: DataFrame) -> Discounts:
    return Discounts.good_turing(
        dict(spectra.select(posexplode(spectra[0])).groupBy("pos").sum("col").collect())
    )


def _word_contributions(
    counts: np.ndarray, smoothing: Smoothing, base_total: float
) -> np.ndarray:
    """Compute each word's contribution to n_terms, known, base_score and the unigram score from its training count."""
    masses = np.where(
        counts > 0, smoothing.discounts[0].apply(counts), smoothing.unknown_mass
    )
    scores = np.log10((counts + 0.5) / base_total), np.log10(
        masses / smoothing.total_mass
    )
    return np.stack([np.ones(len(counts)), counts > 0, *scores])


def _pack_keys(keys: pa.RecordBatch) -> list[bytes]:
    """Pack the `ROW_KEY` columns of a batch of documents, delta-encoding the ids."""
    ids, checksums = keys.columns
    deltas = np.diff(ids.fill_null(0).to_numpy(), prepend=0)
    return [
        pack(deltas),
        pack(ids.is_null().to_numpy(zero_copy_only=False)),
        pack(checksums.to_numpy()),
    ]


def _build_partial_scores(
    keys: Sequence[bytes], copies: int, sums: np.ndarray
) -> pa.RecordBatch:
    """Build `_PARTIAL_SCORES_SCHEMA` rows from `_pack_keys` output and per-document `sums` of `_word_contributions`."""
    ids = pa.array(np.cumsum(unpack(keys[0], np.int64)), mask=unpack(keys[1], np.bool_))
    return pa.record_batch(
        [
            ids,
            unpack(keys[2], np.int32),
            np.full(len(ids), copies),
            *sums[:2].astype(np.int64),
            *sums[2:],
        ],
        names=[*ROW_KEY, "copies", "n_terms", "known", "base_score", "score"],
    )


class _Shard:
    """An in-memory backoff model built from one shard's stored columns."""

    def __init__(self, columns: Mapping, smoothing: Smoothing):
        trigrams, trigram_counts = _unpack_ngram_counts(columns, "trigram")
        is_split = "bigrams" in columns
        bigrams, bigram_counts = (
            _unpack_ngram_counts(columns, "bigram")
            if is_split
            else ngrams.count_suffix_bigrams(trigrams, trigram_counts)
        )
        self._hashes = value_counts(np.concatenate([bigrams.hashes, trigrams.hashes]))[
            0
        ]
        bigrams, trigrams = (
            grams.numbered_by(self._hashes, out=grams.words)
            for grams in (bigrams, trigrams)
        )
        starts = run_starts(bigrams[0])
        self._words = bigrams[0][starts]
        self._occurrences = np.add.reduceat(bigram_counts, starts, dtype=np.int64)

        # If a word ends no n-gram in this shard, its probability cancels in the likelihood ratio, so 1 is a placeholder.
        hashed_probs, (word_discounts, bigram_discounts, trigram_discounts) = (
            np.ones(len(self._hashes) + 1),
            smoothing.discounts,
        )
        if "follower_counts" in columns:
            masses = word_discounts.apply(unpack(columns["follower_counts"], np.int64))
            hashed_probs[ngrams.followers(bigrams)] = masses / smoothing.total_mass
        self._unigrams = Unigrams(
            smoothing.ranked_masses / smoothing.total_mass, hashed_probs
        )
        bigram_model = Backoff(bigrams, bigram_counts, bigram_discounts, self._unigrams)
        del bigrams, bigram_counts, starts
        _release_memory()
        self._trigrams = Backoff(
            trigrams,
            trigram_counts,
            trigram_discounts,
            bigram_model,
            smoothing.min_trigram_count,
        )

    def look_up(self, trigrams: NGrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each trigram's previous word, and the ratio of its trigram to unigram probability."""
        words = trigrams.numbered_by(self._hashes)
        counts, (is_known, positions) = np.zeros(words.shape[1], np.int64), find(
            self._words, words[0]
        )
        counts[is_known] = self._occurrences[positions]
        return counts, self._trigrams.probability(words) / self._unigrams.probability(
            words
        )


def _compute_partial_scores(
    docs: DataFrame, model: KatzModel, base_total: float
) -> DataFrame:
    """Compute `_PARTIAL_SCORES_SCHEMA` rows for `merge_partial_sums`.

    Each document gets one row for its ranked words, and one per queried shard for its unranked words and context
    adjustments. A shard expected to serve far more than `shard_tokens` lookups, because it holds a hot context or the
    input is much larger than the training set, is replicated, and the partitions of `docs` are spread across replicas.
    """
    layout, smoothing = model.layout, model.smoothing
    expected_lookups = col("tokens") * (max(docs.count(), 1) / max(model.texts, 1))
    shards = model.shards.withColumn(
        "replicas", ceil(expected_lookups / (2 * model.shard_tokens))
    )
    hot_shards = (
        shards.filter("replicas > 1")
        .select("shard", "replicas")
        .distinct()
        .toArrow()
        .sort_by("shard")
    )
    ranked_counts = model.ranked_counts

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Zero-pad so that the start token and unranked words, which are clipped to the last index, contribute nothing.
        by_rank = np.pad(
            _word_contributions(ranked_counts, smoothing, base_total),
            [(0, 0), (FIRST_RANK, 1)],
        )
        for batch in slice_batches(_coalesce_batches(batches)):
            grams, rows = layout.trigrams(batch["text"])
            keys, partition_id, starts = (
                batch.select(ROW_KEY),
                batch["lot"][0].as_py(),
                run_starts(rows),
            )
            ranks = grams.words[0].astype(np.intp).clip(max=by_rank.shape[1] - 1)
            sums = [
                np.add.reduceat(contributions[ranks], starts)
                for contributions in by_rank
            ]
            requests = [
                (
                    partition_id % layout.shards,
                    None,
                    None,
                    _pack_keys(keys),
                    pack(np.concatenate(sums)),
                )
            ]

            order = ngrams.sort_order(grams.words)
            routes = layout.shard_of(grams)[order]
            rows = rows[order]
            is_hot, positions = find(hot_shards["shard"].to_numpy(), routes)
            routes[is_hot] += (
                partition_id
                % hot_shards["replicas"].to_numpy()[positions]
                * layout.shards
            )
            for route, indices in groups(routes):
                has_lookup = np.bincount(rows[indices], minlength=len(batch)) > 0
                doc_indices = pack(
                    (np.cumsum(has_lookup) - 1).astype(np.int32)[rows[indices]]
                )
                doc_keys = _pack_keys(keys.filter(has_lookup))
                requests.append(
                    (
                        route,
                        grams.take(order[indices]).packed(),
                        doc_indices,
                        doc_keys,
                        None,
                    )
                )
            yield pa.record_batch(
                list(map(list, zip(*requests))),
                names=["route", "grams", "askers", "documents", "sums"],
            )

    def sum_contributions(row: Mapping, shard: _Shard | None) -> np.ndarray:
        grams = NGrams.unpacked(row["grams"])
        doc_indices = unpack(row["askers"], np.int32)
        counts, ratios = (
            shard.look_up(grams)
            if shard
            else (np.zeros_like(doc_indices), np.ones(len(doc_indices)))
        )
        context_scores = np.bincount(doc_indices, np.log10(ratios))
        is_hashed = grams.words[0] >= FIRST_HASHED_ID
        contributions = _word_contributions(counts[is_hashed], smoothing, base_total)
        sums = np.stack(
            [
                np.bincount(doc_indices[is_hashed], values, len(context_scores))
                for values in contributions
            ],
            dtype=float,
        )
        sums[-1] += context_scores
        return sums

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route = None
        for row in _rows(batches):
            if row["route"] != route:
                route = row["route"]
                shard_columns = {}
                shard = None
                _release_memory()
            if row["documents"] is None:
                shard_columns |= {
                    name: value for name, value in row.items() if value is not None
                }
            elif row["grams"] is None:
                yield _build_partial_scores(
                    row["documents"], 1, unpack(row["sums"], np.float64).reshape(4, -1)
                )
            else:
                if shard_columns:
                    shard_columns, shard = {}, _Shard(shard_columns, smoothing)
                yield _build_partial_scores(
                    row["documents"], 0, sum_contributions(row, shard)
                )

    requests_df = (
        with_row_key(docs)
        .withColumn("lot", spark_partition_id())
        .mapInArrow(build_requests, _LOOKUP_SCHEMA)
    )
    routes = transform(
        sequence(lit(0), col("replicas") - 1),
        lambda n: col("shard") + n * layout.shards,
    )
    replicas_df = shards.withColumn("route", explode(routes)).drop(
        "shard", "tokens", "replicas"
    )
    return (
        replicas_df.unionByName(requests_df, allowMissingColumns=True)
        .withColumn("route", col("route").cast("int"))
        .repartitionById(
            layout.shards + sum(hot_shards["replicas"].to_pylist()) - len(hot_shards),
            "route",
        )
        .sortWithinPartitions("route", col("documents").isNotNull())
        .mapInArrow(score_requests, _PARTIAL_SCORES_SCHEMA)
    )
