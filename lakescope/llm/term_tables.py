"""Term tables with one row per distinct term in a corpus, and per-document sums of their values.

Terms are highly skewed join keys, so documents are joined to a term table in two stages. A bounded number of the
most frequent terms are joined map-side. The remaining terms go through a shuffle join, which then has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from lakescope.llm.arrays import list_array, value_counts
from lakescope.llm.text import Terms, slice_batches

Splitter = Callable[[pa.Array], Terms]

ROW_KEY = ("doc_id", "checksum")
MAX_COMMON_TERM_LENGTH = 256


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and `text` (empty if null). The checksum distinguishes texts with duplicate or null ids."""
    text = coalesce("text", lit(""))
    return docs.select(
        col("doc_id").cast("long"), F.hash(text).alias("checksum"), text.alias("text")
    )


def count_terms(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return (term, occurrences) aggregated over all texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = splitter(batch["text"])
            yield pa.record_batch(
                {"term": terms.vocabulary, "occurrences": np.bincount(terms.codes)}
            )

    partial_counts = (
        with_row_key(docs)
        .select("text")
        .mapInArrow(count_batches, "term string, occurrences long")
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def count_of_counts(term_table: DataFrame) -> dict[int, int]:
    """Return the number of terms for each occurrence count. N total occurrences yield at most sqrt(2N) entries."""
    return dict(term_table.groupBy("occurrences").count().collect())


def commonest(
    term_table: DataFrame, histogram: Mapping[int, int], limit: int
) -> pa.Table:
    """Collect up to `limit` short terms by descending frequency. `histogram` comes from `count_of_counts`."""
    cutoff, num_terms = 0, 0
    for occurrences in sorted(histogram, reverse=True):
        num_terms += histogram[occurrences]
        if num_terms > limit:
            cutoff = occurrences
            break
    common_terms = term_table.filter(
        (col("occurrences") > cutoff) & (octet_length("term") <= MAX_COMMON_TERM_LENGTH)
    )
    return (
        common_terms.toArrow()
        .sort_by([("occurrences", "descending"), ("term", "ascending")])
        .combine_chunks()
    )


def partial_term_sums(
    docs: DataFrame,
    splitter: Splitter,
    term_table: DataFrame,
    common_terms: pa.Table,
    defaults: Mapping[str, float],
) -> DataFrame:
    """Return per-document partial sums of n_bytes, n_terms and term values, for `merge_partial_sums`.

    `common_terms` is a subset of `term_table`. `defaults` maps each summed column to the value used for terms that
    are missing from the table.
    """

    def join_common_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = splitter(batch["text"])
            pairs, frequencies = value_counts(terms.rows() << 32 | terms.codes)
            rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
            common_indices = (
                pc.index_in(terms.vocabulary, common_terms["term"])
                .fill_null(-1)
                .to_numpy()[codes]
            )
            is_rare = common_indices < 0
            sums = {}
            for name in defaults:
                weighted = (
                    np.append(common_terms[name].to_numpy(), 0)[common_indices]
                    * frequencies
                )
                sums[name] = np.bincount(rows, weighted, len(batch)).astype(
                    weighted.dtype
                )
            rare_term_counts = pa.StructArray.from_arrays(
                [terms.vocabulary.take(codes[is_rare]), frequencies[is_rare]],
                ["term", "frequency"],
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "copies": np.ones(len(batch), np.int64),
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_terms": terms.lengths,
                    **sums,
                    "rest": list_array(
                        rare_term_counts,
                        np.bincount(rows[is_rare], minlength=len(batch)),
                    ),
                }
            )

    value_fields = ", ".join(
        f"{name} {term_table.schema[name].dataType.simpleString()}" for name in defaults
    )
    schema = (
        f"doc_id long, checksum int, copies long, n_bytes long, n_terms long, {value_fields}, "
        "rest array<struct<term string, frequency long>>"
    )
    # Attach document-level totals to the first rare-term row so that the texts are scanned only once.
    doc_totals = when(
        coalesce("pos", lit(0)) == 0, struct("copies", "n_bytes", "n_terms", *defaults)
    )
    rare_terms = (
        with_row_key(docs)
        .mapInArrow(join_common_terms, schema)
        .select("*", posexplode_outer("rest"))
        .select(
            *ROW_KEY,
            doc_totals.alias("own"),
            # Salt the null join key of documents without rare terms to avoid skew. Any term is safe at frequency 0.
            coalesce("col.term", concat_ws(" ", *ROW_KEY)).alias("term"),
            coalesce("col.frequency", lit(0)).alias("frequency"),
        )
    )
    return rare_terms.join(term_table.select("term", *defaults), "term", "left").select(
        *ROW_KEY,
        "own.copies",
        "own.n_bytes",
        "own.n_terms",
        *[
            (
                coalesce(f"own.{name}", lit(0))
                + col("frequency") * coalesce(name, lit(default))
            ).alias(name)
            for name, default in defaults.items()
        ],
    )


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Return doc_id and the total of each value column for every original document row, preserving duplicates."""
    dtypes = {
        name: dtype
        for name, dtype in partial_sums.dtypes
        if name not in (*ROW_KEY, "copies")
    }
    totals = partial_sums.groupBy(*ROW_KEY).agg(
        *[F.sum(name).alias(name) for name in ("copies", *dtypes)]
    )
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(
        "doc_id",
        *[(col(c) / col("copies")).cast(dtype).alias(c) for c, dtype in dtypes.items()],
    )
