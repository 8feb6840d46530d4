"""Count tokens without materializing token ids, encoding each distinct pre-token in the corpus only once.

Raw texts are split into pre-tokens at boundaries that no token can span: before the space that starts a word and,
if the tokenizer's pre-tokenizer allows it, around sentence punctuation. This step is fully vectorized.
Normalization, further splitting and merges are delegated to the tokenizer library, once per distinct pre-token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakescope.llm.arrays import find, list_array
from lakescope.llm.term_tables import (
    merge_partial_sums,
    commonest,
    count_of_counts,
    count_terms,
    partial_term_sums,
)
from lakescope.llm.text import Terms
from lakescope.session import materialize

SENTENCE_MARKS = ".,;:!?\n"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common_pre_tokens: int = 1 << 19
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row of `docs` (doc_id, text).

    `tokenizer_file` is a `tokenizers` .json or a `sentencepiece` .model file whose tokens do not span word
    boundaries. It is read on the driver and shipped with the job. Counts match those of the library on the full
    text, without added special tokens. Up to `max_common_pre_tokens` pre-tokens are joined map-side and the rest
    in a shuffle join; this setting does not affect the result.

    Null or empty texts have zero bytes and zero tokens. Duplicate rows and rows with a null id each get a count.
    Empty input produces empty output; other columns are ignored.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"expected a {' or '.join(_LOADERS)} tokenizer file, not {path.name}"
        )
    pre_tokenizer, count_fn = _LOADERS[path.suffix](path.read_bytes())

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "n_tokens",
                pa.array(map(count_fn, batch["term"].to_pylist()), pa.int64()),
            )

    term_counts = count_terms(docs, pre_tokenizer.split)
    term_table = materialize(
        term_counts.mapInArrow(
            add_token_counts, "term string, occurrences long, n_tokens long"
        )
    )
    common_terms = commonest(
        term_table, count_of_counts(term_table), max_common_pre_tokens
    )
    totals = merge_partial_sums(
        partial_term_sums(
            docs, pre_tokenizer.split, term_table, common_terms, {"n_tokens": 0}
        )
    )
    return totals.select("doc_id", "n_bytes", "n_tokens")


@dataclass(frozen=True)
class PreTokenizer:
    """A tokenizer's split rules: the punctuation `marks` it separates from letters, and whether it prepends a space."""

    marks: bytes
    adds_space: bool

    def split(self, texts: pa.Array) -> Terms:
        if self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        texts = texts.cast(pa.string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        splits = (
            self._cuts(
                np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
            + offsets[0]
        )
        boundaries = np.sort(np.concatenate([offsets, splits]).astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        )
        return Terms.from_lists(
            list_array(pre_tokens, np.diff(np.searchsorted(boundaries, offsets)))
        )

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the concatenated texts.

        Splits must not depend on adjacent texts, or two passes over the data could disagree.
        """

        def is_letter(positions: np.ndarray) -> np.ndarray:
            return (data.take(positions, mode="clip") | 0x20) - ord("a") < 26

        spaces = np.flatnonzero(data == ord(" "))
        prev1, prev2, prev3 = (
            data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Keep whitespace runs intact. Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three with E1-E3.
        may_follow_whitespace = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        marks = np.flatnonzero(
            np.isin(data, np.frombuffer(self.marks, np.uint8), kind="sort")
        )
        ends_run = is_letter(marks + 1) & (
            data.take(marks - 1, mode="clip") - 0x21 < 0x5E
        )
        ends_run &= ~find(text_starts, marks)[0]
        return np.concatenate(
            [
                spaces[~may_follow_whitespace],
                marks[is_letter(marks - 1)],
                marks[ends_run] + 1,
            ]
        )


def _load_json(definition: bytes) -> tuple[PreTokenizer, Callable[[str], int]]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def is_safe_split(*parts: str) -> bool:
        return encode("".join(parts)) == [
            token_id for part in parts for token_id in encode(part)
        ]

    def is_delimiter(mark: str) -> bool:
        spans = [
            span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}b")
        ]
        return (
            (spans[0], spans[-1]) == ((0, 1), (2, 3))
            and is_safe_split("a", mark, "b")
            and mark not in added_chars
        )

    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or not is_safe_split("a", " b"):
        raise ValueError("the tokenizer does not cut texts into words")
    return PreTokenizer(
        "".join(filter(is_delimiter, SENTENCE_MARKS)).encode(), False
    ), lambda text: len(encode(text))


def _load_sentencepiece(definition: bytes) -> tuple[PreTokenizer, Callable[[str], int]]:
    model = SentencePieceProcessor(model_proto=definition)
    space_token_count = len(model.encode("a ")) - len(model.encode("a"))
    # SentencePiece adds the leading space back, unless the input is empty.
    return PreTokenizer(b"", True), lambda text: (
        space_token_count if text == " " else len(model.encode(text[1:]))
    )


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}
