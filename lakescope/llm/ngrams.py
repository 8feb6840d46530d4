"""Per-shard computations for a backoff model: n-gram tables, Good-Turing discounts and the backoff recursion.

A table has one row of word ids each for the previous word, the word before that (trigrams only) and the current
word, so sorting groups n-grams by context. A frequent word's id is its rank. Any other word is identified by its
64-bit hash, and its id refers to an entry in the table's own hash array.

Tables are processed in chunks, so a task needs little memory beyond the table and its result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from lakescope.llm import arrays
from lakescope.llm.arrays import find, pack, run_starts, runs, value_counts, unpack

FIRST_HASHED_ID = 1 << 31
MAX_DISCOUNTED_COUNT = 5
GRAMS_AT_ONCE = 1 << 17
BINARY_SEARCH_STEPS = 5


@dataclass(frozen=True)
class NGrams:
    """N-grams stored as columns of `words`. The id `FIRST_HASHED_ID + i` refers to entry i of the sorted `hashes`."""

    words: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> NGrams:
        """Select the n-grams at `indices`, dropping unused hashes."""
        words = self.words.take(indices, axis=1)
        is_hashed = words >= FIRST_HASHED_ID
        used_ids, inverse = np.unique(words[is_hashed], return_inverse=True)
        words[is_hashed] = inverse + FIRST_HASHED_ID
        return NGrams(words, self.hashes[used_ids - FIRST_HASHED_ID])

    def numbered_by(
        self, hashes: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Remap the ids in `words` to another sorted `hashes` array. Missing hashes all get the next unused id.

        If given, `out` receives the result. It may be `words` itself for an in-place update.
        """
        found, indices = find(hashes, self.hashes)
        id_map = np.full(len(self.hashes), FIRST_HASHED_ID + len(hashes), np.uint32)
        id_map[found] = indices + FIRST_HASHED_ID
        out = np.empty_like(self.words) if out is None else out
        for chunk in _chunk_slices(0, out.shape[1]):
            words = self.words[:, chunk].copy()
            is_hashed = words >= FIRST_HASHED_ID
            words[is_hashed] = id_map[words[is_hashed] - FIRST_HASHED_ID]
            out[:, chunk] = words
        return out

    def identities(self, row: int) -> np.ndarray:
        """Return the rank or hash of each word in `row`. These values are consistent across tables."""
        words = self.words[row].astype(np.uint64)
        is_hashed = words >= FIRST_HASHED_ID
        words[is_hashed] = self.hashes[words[is_hashed] - FIRST_HASHED_ID]
        return words

    def packed(self) -> list[bytes]:
        """Serialize sorted n-grams, delta-encoding the hashes and context rows."""
        deltas = (
            np.diff(row, prepend=row.dtype.type(0))
            for row in (self.hashes, *self.words[:-1])
        )
        return [*map(pack, deltas), pack(self.words[-1])]

    @classmethod
    def unpacked(cls, packed: Sequence[bytes]) -> NGrams:
        words = np.stack([unpack(row, np.uint32) for row in packed[1:]])
        np.cumsum(words[:-1], axis=1, dtype=np.uint32, out=words[:-1])
        return cls(words, np.cumsum(unpack(packed[0], np.uint64)))


def _chunk_slices(start: int, stop: int) -> Iterator[slice]:
    for chunk_start in range(start, stop, GRAMS_AT_ONCE):
        yield slice(chunk_start, min(chunk_start + GRAMS_AT_ONCE, stop))


def _is_run_start(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that differ from their predecessor in any of `rows`."""
    is_start = np.zeros(rows.shape[1], bool)
    is_start[:1] = True
    for row in rows:
        is_start[1:] |= row[1:] != row[:-1]
    return is_start


def _run_aligned_slices(is_start: np.ndarray) -> Iterator[slice]:
    """Yield chunk slices, each extended to a run boundary so that no run is split."""
    stop = 0
    while stop < len(is_start):
        start = stop
        remaining = is_start[stop + GRAMS_AT_ONCE :]
        stop = (
            start + GRAMS_AT_ONCE + int(remaining.argmax())
            if remaining.any()
            else len(is_start)
        )
        yield slice(start, stop)


def context(words: np.ndarray) -> np.ndarray:
    return words[0] if len(words) == 2 else words[0].astype(np.uint64) << 32 | words[1]


def drop_first_word(words: np.ndarray) -> np.ndarray:
    """Drop the earliest word of each n-gram."""
    return words[1:] if len(words) == 2 else words[::2]


def followers(words: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct hash array indices of the hashed words that end an n-gram."""
    return value_counts(words[-1][words[-1] >= FIRST_HASHED_ID])[0] - FIRST_HASHED_ID


def sort_order(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort the n-grams.

    NumPy's sort is much faster than argsort, so each pass, from the last row to the first, sorts integer keys that
    pack an n-gram's index together with as many of its word ids as fit.
    """
    word_bits = (
        int(np.bitwise_or.reduce(words, axis=None)) % FIRST_HASHED_ID
    ).bit_length() + 1
    order = None
    size = words.shape[1]
    index_bits = words.shape[1].bit_length()
    rows_per_pass = (64 - index_bits) // word_bits
    id_gap = FIRST_HASHED_ID - (1 << word_bits - 1)
    for row_offset in range(0, len(words), rows_per_pass):
        keys = np.arange(size, dtype=np.uint64)
        for i, row in enumerate(words[::-1][row_offset : row_offset + rows_per_pass]):
            shift = index_bits + i * word_bits
            for chunk in _chunk_slices(0, size):
                word_ids = row[order[chunk] if row_offset else chunk]
                keys[chunk] |= np.left_shift(
                    word_ids - word_ids // FIRST_HASHED_ID * id_gap,
                    shift,
                    dtype=np.uint64,
                )
        keys.sort()
        keys &= (1 << index_bits) - 1
        indices = keys.view(np.int64)
        if row_offset:
            for chunk in _chunk_slices(0, size):
                indices[chunk] = order[indices[chunk]]
        order = indices
    return order


def summed(parts: list[tuple[NGrams, np.ndarray]]) -> tuple[NGrams, np.ndarray]:
    """Aggregate (n-grams, counts) pairs into sorted distinct n-grams and totals. Empties `parts` to free memory."""
    hashes = value_counts(np.concatenate([ngrams.hashes for ngrams, _ in parts]))[0]
    stop = sum(len(counts) for _, counts in parts)
    words, counts = np.empty((len(parts[0][0].words), stop), np.uint32), np.empty(
        stop, np.int64
    )
    while parts:
        start = stop - len(parts[-1][1])
        parts[-1][0].numbered_by(hashes, out=words[:, start:stop])
        counts[start:stop] = parts.pop()[1]
        stop = start
    order = sort_order(words)
    for row in (*words, counts):
        row[:] = row[order]
    del order, row
    is_start = _is_run_start(words)
    counts = np.add.reduceat(counts, np.flatnonzero(is_start))
    return NGrams(words.compress(is_start, axis=1), hashes), counts


def merged(parts: Iterable[tuple[NGrams, np.ndarray]]) -> tuple[NGrams, np.ndarray]:
    """Apply `summed` incrementally to sorted, deduplicated parts. Memory scales with the distinct n-gram count."""
    buffer, pending_count = [], 0
    for part in parts:
        buffer.append(part)
        pending_count += len(part[1])
        if pending_count > arrays.MERGE_KEYS:
            buffer, pending_count = [summed(buffer)], 0
    return summed(buffer) if len(buffer) > 1 else buffer[0]


def count_suffix_bigrams(
    trigrams: NGrams, counts: np.ndarray
) -> tuple[NGrams, np.ndarray]:
    """Return the sorted, distinct suffix bigrams of sorted `trigrams`, with their total counts."""

    def aggregate_chunk(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        previous, last = drop_first_word(trigrams.words[:, chunk])
        return arrays.sum_counts(
            [(previous.astype(np.uint64) << 32 | last, counts[chunk].astype(np.int64))]
        )

    words, totals = [], []
    for chunk in _run_aligned_slices(_is_run_start(trigrams.words[:1])):
        keys, sums = arrays.merge_counts(
            map(aggregate_chunk, _chunk_slices(chunk.start, chunk.stop))
        )
        words.append(np.stack([(keys >> 32).astype(np.uint32), keys.astype(np.uint32)]))
        totals.append(sums)
    words = np.concatenate(words, axis=1)
    return NGrams(words, trigrams.hashes), np.concatenate(totals)


def spectrum(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts for the low frequencies used in Good-Turing discounting."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    )


@dataclass(frozen=True)
class Discounts:
    """Discount factors indexed by count. The last factor is 1 and applies to all higher counts."""

    factors: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: Mapping[int, int]) -> Discounts:
        """Estimate Katz discounts from a mapping of each count to the number of n-grams with that count.

        Small or highly repetitive corpora can yield factors outside (0, 1). In that case the discount cutoff is
        lowered, and if no cutoff works, singleton counts are halved.
        """
        for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
            mass = np.array(
                [
                    count * counts_of_counts.get(count, 0)
                    for count in range(1, cutoff + 2)
                ],
                float,
            )
            if mass.all() and mass[-1] < mass[0]:
                correction = mass[-1] / mass[0]
                factors = (mass[1:] / mass[:-1] - correction) / (1 - correction)
                if ((factors > 0) & (factors < 1)).all():
                    return cls(np.concatenate([[1], factors, [1]]))
        return cls(np.array([1, 0.5, 1]))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, len(self.factors) - 1)]


@dataclass(frozen=True)
class Unigrams:
    """Base case of the backoff recursion: unigram probabilities for each rank and each of a table's hashes."""

    ranked: np.ndarray
    hashed: np.ndarray

    def probability(self, words: np.ndarray) -> np.ndarray:
        is_hashed = words[-1] >= FIRST_HASHED_ID
        result = self.ranked.take(words[-1], mode="clip")
        result[is_hashed] = self.hashed[words[-1][is_hashed] - FIRST_HASHED_ID]
        return result


class SortedKeys:
    """`find` for distinct keys that exceed the CPU cache: searches a sparse index, then binary searches one block."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._marks = keys[:: 1 << BINARY_SEARCH_STEPS][1:].copy()

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._marks):
            return find(self._keys, query_keys)
        indices = (
            np.searchsorted(self._marks, query_keys, "right") << BINARY_SEARCH_STEPS
        )
        for step in 1 << np.arange(BINARY_SEARCH_STEPS)[::-1]:
            indices += (
                self._keys.take(indices + step, mode="clip") <= query_keys
            ) * step
        indices = np.minimum(indices, len(self._keys) - 1)
        found = self._keys[indices] == query_keys
        return found, indices[found]

    def find_guessed(
        self, query_keys: np.ndarray, index_hints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `find`, but check `index_hints` first and search only for the misses."""
        indices = index_hints.astype(np.int64)
        found = self._keys[indices] == query_keys
        misses = np.flatnonzero(~found)
        fallback_found, fallback_indices = self.find(query_keys[misses])
        fallback_hits = misses[fallback_found]
        found[fallback_hits], indices[fallback_hits] = True, fallback_indices
        return found, indices[found]


class Backoff:
    """One order of the model, built from the sorted n-grams `words` and backing off to `lower_order`.

    N-grams seen fewer than `min_count` times count toward their context's total but are pruned, leaving their
    probability mass for backoff. Each context's backoff weight normalizes its probabilities to sum to one.
    """

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: Discounts,
        lower_order: Backoff | Unigrams,
        min_count: int = 1,
    ):
        is_start = _is_run_start(words[:-1])
        keys = np.empty(np.count_nonzero(counts >= min_count), np.int64)
        contexts = np.empty(np.count_nonzero(is_start), context(words[:, :0]).dtype)
        self._lower = lower_order
        self._weights = np.empty(len(contexts))
        self._probabilities = np.empty(len(keys))
        self._starts = np.empty(len(contexts), np.min_scalar_type(len(keys)))
        key_slice = context_slice = slice(0, 0)
        for chunk in _run_aligned_slices(is_start):
            retained, probs, weights = _estimate_probabilities(
                words[:, chunk],
                counts[chunk].astype(np.int64),
                discounts,
                lower_order,
                min_count,
            )
            starts, lengths = runs(context(retained))
            key_slice = slice(key_slice.stop, key_slice.stop + len(probs))
            context_slice = slice(context_slice.stop, context_slice.stop + len(weights))
            keys[key_slice] = (
                np.repeat(
                    np.arange(context_slice.start, context_slice.stop) << 32, lengths
                )
                | retained[-1]
            )
            contexts[context_slice], self._starts[context_slice] = (
                context(retained)[starts],
                starts + key_slice.start,
            )
            self._probabilities[key_slice], self._weights[context_slice] = (
                probs,
                weights,
            )
        self._keys = SortedKeys(keys)
        self._contexts = SortedKeys(contexts[: context_slice.stop])

    def probability(self, words: np.ndarray) -> np.ndarray:
        """Return the discounted probability if an n-gram is stored, else the weighted lower-order probability."""
        result = np.empty(words.shape[1])
        for chunk in _chunk_slices(0, len(result)):
            result[chunk] = self._look_up(words[:, chunk])
        return result

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        result = np.ones(words.shape[1])
        is_unseen = np.ones(words.shape[1], bool)
        query_keys = context(words)
        starts, lengths = runs(query_keys)
        has_context, contexts = self._contexts.find(query_keys[starts])
        has_context, contexts = np.repeat(has_context, lengths), np.repeat(
            contexts, lengths[has_context]
        )
        result[has_context] = self._weights[contexts]
        # Most contexts have a single n-gram, so the context's start offset is a good index hint.
        is_stored, key_indices = self._keys.find_guessed(
            contexts << 32 | words[-1][has_context], self._starts[contexts]
        )
        hit_indices = np.flatnonzero(has_context)[is_stored]
        result[hit_indices], is_unseen[hit_indices] = (
            self._probabilities[key_indices],
            False,
        )
        result[is_unseen] *= self._lower.probability(
            drop_first_word(words).compress(is_unseen, axis=1)
        )
        return result


def _estimate_probabilities(
    words: np.ndarray,
    counts: np.ndarray,
    discounts: Discounts,
    lower_order: Backoff | Unigrams,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the retained n-grams, their probabilities and the backoff weights for a chunk of complete contexts."""
    starts, lengths = runs(context(words))
    totals = np.add.reduceat(counts, starts)
    is_retained = counts >= min_count
    if not is_retained.all():
        words = words[:, is_retained]
        counts = counts[is_retained]
        totals = totals[np.logical_or.reduceat(is_retained, starts)]
        starts, lengths = runs(context(words))
    unseen_lower_mass = 1 - np.add.reduceat(
        lower_order.probability(drop_first_word(words)), starts
    )
    discounted = discounts.apply(counts)
    discounted_totals = np.add.reduceat(discounted, starts)
    # Add a pseudocount to contexts with no discounted counts, so that no word gets zero probability.
    totals += discounted_totals >= totals
    return (
        words,
        discounted / np.repeat(totals, lengths),
        (1 - discounted_totals / totals) / unseen_lower_mass,
    )
