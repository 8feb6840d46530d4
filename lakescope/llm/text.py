"""Array representation of tokenized texts, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakescope.llm.arrays import offsets, concat_ranges, runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 << 20
ROW_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row-aligned slices with about `target_bytes` of `text` and at most `target_bytes / ROW_BYTES` rows."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        starts, _ = runs(offsets(row_sizes)[:-1] // target_bytes)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and an idle one would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms in text order: `codes` index into `vocabulary`, `lengths` count the terms per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, term_lists: pa.ListArray) -> Terms:
        """Build `Terms` from one list of strings per text, dropping empty strings."""
        terms = term_lists.flatten()
        text_offsets = offsets(term_lists.value_lengths().fill_null(0).to_numpy())
        is_nonempty = pc.binary_length(terms).to_numpy() > 0
        if not is_nonempty.all():
            terms = terms.filter(is_nonempty)
            text_offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), text_offsets)
        encoded = terms.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.diff(text_offsets)
        )

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each term."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def split_into(self, subterm_lists: pa.ListArray) -> Terms:
        """Replace every term with its subterms, given as one list per vocabulary entry."""
        subterms = self.from_lists(subterm_lists)
        counts = subterms.lengths[self.codes]
        codes = subterms.codes[
            concat_ranges(offsets(subterms.lengths)[self.codes], counts)
        ]
        return Terms(
            subterms.vocabulary, codes, np.diff(offsets(counts)[offsets(self.lengths)])
        )


def lower_words(texts: pa.Array) -> Terms:
    """Split texts into `WORD_PATTERN` matches, lowercasing ASCII letters only. A null text yields no terms."""
    return Terms.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
