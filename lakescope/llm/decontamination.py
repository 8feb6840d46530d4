"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Texts are compared as sequences of lowercase alphanumeric words. A sliding window of an item's size starts at every
word of a document. Windows are embedded with CGK walks and looked up in bit-sampling hash tables of the items, and
each collision is verified by exact edit distance. A bigram prefilter skips a window only if it contains too few of
the benchmark's bigrams to be within the allowed distance of any item.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from lakescope.llm.arrays import (
    groups,
    list_array,
    offsets,
    concat_ranges,
    runs,
    value_counts,
)
from lakescope.llm.cgk import CgkHasher, best_alignments
from lakescope.llm.text import Terms, slice_batches
from lakescope.session import materialize

MAX_PASSAGE_WORDS = 64
INDEX_BYTES = 8 << 20
WINDOW_BATCH_SIZE = 2048
ALIGNMENT_BATCH_SIZE = 8192

# In scripts that are written without spaces, every character counts as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LINE_BREAK = r"[\n-\r\x{85}\x{2028}\x{2029}]"
_MATCHES_TYPE = "array<struct<item_id long, edits int, end_word int>>"


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds and target recall for leak detection.

    An item has leaked if a span of the document is within `edit_rate` word edits per item word. `recall` is the
    probability of detecting a leak with that many edits; exact matches are always detected. Items shorter than
    `min_words` words occur in ordinary text by chance, so they must exactly match the words of a whole line or the
    whole document. Items longer than `MAX_PASSAGE_WORDS` are split into passages, and a match on any passage counts.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Match `docs` (doc_id, text) against `benchmark` (item_id, text); return (doc_id, contaminated, matches) per row.

    `matches` lists each leaked item once, with its minimum edit distance and the word offset where that match ends.
    The benchmark is shipped to the executors to avoid shuffling the corpus, with one pass per `index_bytes` of items.

    Null and empty texts never match, on either side. Items with a null id are ignored and duplicate items have no
    effect. Duplicate documents and those with a null id each get an output row. An empty benchmark produces no
    matches, empty `docs` produces no rows, and other columns are ignored.
    """

    def add_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("matches", array_sort(concat("matches", matches)))

    initial_df = docs.select(
        "doc_id", "text", array().cast(_MATCHES_TYPE).alias("matches")
    )
    matches_df = _fold_over_indexes(
        initial_df, add_matches, benchmark, tolerance, index_bytes
    )
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` finds no match, keeping all columns."""
    return _fold_over_indexes(
        docs,
        lambda df, matches: df.filter(F.size(matches) == 0),
        benchmark,
        tolerance,
        index_bytes,
    )


def _fold_over_indexes(
    docs: DataFrame,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    index_bytes: int,
) -> DataFrame:
    """Fold each benchmark shard's matches into `docs` with `apply_matches`, holding one index in memory at a time."""
    items = (
        benchmark.select(col("item_id").cast("long").alias("item_id"), "text")
        .dropna()
        .distinct()
    )
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / index_bytes
    )
    for shard_id in range(num_shards):
        docs = materialize(docs) if shard_id else docs
        shard = items.filter(
            pmod(xxhash64("item_id"), lit(num_shards)) == shard_id
        ).toArrow()
        docs = apply_matches(
            docs,
            _find_matches(
                col("text"), BenchmarkIndex(shard.sort_by("text"), tolerance)
            ),
        )
    return docs


def _find_matches(text: Column, index: BenchmarkIndex) -> Column:
    @arrow_udf(_MATCHES_TYPE)
    def match_benchmark(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                index.search(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    return match_benchmark(text)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the flattened word hashes and the word count of each text."""
    tokens = Terms.from_lists(pc.ascii_split_whitespace(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), _UNSPACED_SCRIPTS, r" \0 "
    )
    words = tokens.split_into(pc.split_pattern_regex(normalized, r"[^\pL\pN\pM]+"))
    return words.hashes() | np.uint64(1), words.lengths


def _padded_windows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of `width` words from each start offset, zero-padded from its end offset."""
    indices = starts[:, None] + np.arange(width)
    return words.take(indices, mode="clip") * (indices < ends[:, None])


@dataclass(frozen=True)
class _LengthBucket:
    """The hash tables for passages that share a window `length`, stored as one sorted array."""

    length: int
    edits: int
    hasher: CgkHasher
    keys: np.ndarray
    passages: np.ndarray


class BenchmarkIndex:
    """An LSH index of benchmark passages for approximate matching against texts."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words, sizes = _words(items["text"].combine_chunks())
        self._short_items: dict[bytes, list[int]] = {}
        is_short = (sizes > 0) & (sizes < tolerance.min_words)
        short_starts = offsets(sizes)[:-1][is_short]
        short_sizes = sizes[is_short]
        for item_id, start, size in zip(
            items["item_id"].to_numpy()[is_short], short_starts, short_sizes
        ):
            self._short_items.setdefault(
                words[start : start + size].tobytes(), []
            ).append(item_id)
        self._short_sizes = np.unique(short_sizes)

        num_chunks = -(-sizes // MAX_PASSAGE_WORDS) * (sizes >= tolerance.min_words)
        item = np.repeat(np.arange(len(sizes)), num_chunks)
        chunk = concat_ranges(np.zeros_like(num_chunks), num_chunks)
        starts, ends = (
            offsets(sizes)[item] + sizes[item] * bound // num_chunks[item]
            for bound in (chunk, chunk + 1)
        )
        self._item_ids = items["item_id"].to_numpy()[item]
        self._lengths = ends - starts
        self._passages = _padded_windows(words, starts, ends, MAX_PASSAGE_WORDS)
        self._edits = (self._lengths * tolerance.edit_rate + 1e-9).astype(np.int64)

        self._pair_bits = max(16, len(words).bit_length() + 5)
        self._has_pair = np.zeros(1 << self._pair_bits, bool)
        self._has_pair[self._pairs(words)] = True

        # The window length is the passage length rounded down to three significant bits, to limit the bucket count.
        step = 1 << np.maximum(np.log2(self._lengths).astype(np.int64) - 2, 0)
        self._classes = []
        for length, indices in groups(self._lengths // step * step):
            max_edits = int(self._edits[indices].max())
            hasher = CgkHasher.for_recall(length, max_edits, tolerance.recall)
            keys = hasher.keys(self._passages[indices, :length])
            order = np.argsort(keys, axis=None)
            self._classes.append(
                _LengthBucket(
                    length,
                    max_edits,
                    hasher,
                    keys.ravel()[order],
                    indices[order // keys.shape[1]],
                )
            )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the benchmark matches for each text."""
        words, sizes = _words(texts)
        bounds = offsets(sizes)
        hits = [
            self._verify(words, bounds, starts, passages)
            for starts, passages in self._collisions(words, bounds)
        ]
        if self._short_items:
            hits.append(self._short_matches(texts, words, bounds))
        matches = np.concatenate([np.zeros((4, 0), np.int64), *hits], axis=1)
        row, item_id, edits, end = matches[:, np.lexsort(matches[::-1])]
        best = np.union1d(runs(row)[0], runs(item_id)[0])
        fields = [
            item_id[best],
            edits[best].astype(np.int32),
            end[best].astype(np.int32),
        ]
        structs = pa.StructArray.from_arrays(fields, ["item_id", "edits", "end_word"])
        return list_array(structs, np.bincount(row[best], minlength=len(texts)))

    def _short_matches(
        self, texts: pa.Array, words: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return (text index, item id, edits, end offset) for lines and texts that exactly match a short item."""
        _, line_sizes = _words(pc.split_pattern_regex(texts, _LINE_BREAK).flatten())
        matches = []
        for span_bounds in (offsets(line_sizes), bounds):
            candidates = np.flatnonzero(
                np.isin(np.diff(span_bounds), self._short_sizes)
            )
            rows = np.searchsorted(bounds, span_bounds[candidates], "right") - 1
            for row, start, end in zip(
                rows, span_bounds[candidates], span_bounds[candidates + 1]
            ):
                item_ids = self._short_items.get(words[start:end].tobytes(), ())
                matches += [
                    (row, item_id, 0, end - bounds[row]) for item_id in item_ids
                ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return (
            (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
            >> (64 - self._pair_bits)
        ).view(np.int64)

    def _collisions(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate pairs: window start offsets and the passages they collide with."""
        bigram_cumsum = offsets(
            np.pad(self._has_pair[self._pairs(words)], (0, MAX_PASSAGE_WORDS))
        ).astype(np.uint8)
        for bucket in self._classes:
            # Each edit breaks at most two bigrams. The cumulative sum may overflow, but its differences stay correct.
            bigram_counts = (
                bigram_cumsum[bucket.length - 1 :][: len(words)]
                - bigram_cumsum[: len(words)]
            )
            candidates = np.flatnonzero(
                bigram_counts >= bucket.length - 1 - 2 * bucket.edits
            )
            for batch_start in range(0, len(candidates), WINDOW_BATCH_SIZE):
                starts = candidates[batch_start : batch_start + WINDOW_BATCH_SIZE]
                ends = bounds[np.searchsorted(bounds, starts, "right")]
                keys = bucket.hasher.keys(
                    _padded_windows(words, starts, ends, bucket.length)
                )
                low = np.searchsorted(bucket.keys, keys)
                window, table = np.nonzero(bucket.keys.take(low, mode="clip") == keys)
                counts = (
                    np.searchsorted(bucket.keys, keys[window, table], "right")
                    - low[window, table]
                )
                passages = bucket.passages[concat_ranges(low[window, table], counts)]
                pairs, _ = value_counts(
                    np.repeat(starts[window], counts) << 32 | passages
                )
                for batch in np.array_split(
                    pairs, math.ceil(len(pairs) / ALIGNMENT_BATCH_SIZE) or 1
                ):
                    yield batch >> 32, batch & 0xFFFFFFFF

    def _verify(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        starts: np.ndarray,
        passages: np.ndarray,
    ) -> np.ndarray:
        """Return (text index, item id, edits, end offset) for candidates within the allowed edit distance."""
        lengths = self._lengths[passages]
        max_edits = self._edits[passages]
        rows = np.searchsorted(bounds, starts, "right") - 1
        lower = np.maximum(starts - max_edits, bounds[rows])
        upper = np.minimum(starts + lengths + max_edits, bounds[rows + 1])
        regions = _padded_windows(words, lower, upper, (upper - lower).max(initial=0))
        edits, ends = best_alignments(self._passages[passages], lengths, regions)
        return np.stack(
            [rows, self._item_ids[passages], edits, lower + ends - bounds[rows]]
        )[:, edits <= max_edits]
