"""Word shingle sets and their prefixes for prefix filtering, globally ordered by ascending document frequency.

Under any global order, two sets that meet the similarity threshold must share a shingle in their prefixes. Putting
rare shingles first makes the filter selective, and shingles unique to one document are dropped from the prefix.

Document frequencies are computed over the whole corpus. Each block of documents sends one request row to each
shard, with five bytes per shingle in that shard, and receives one byte per shingle in response.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from lakescope.llm.arrays import (
    offsets,
    concat_ranges,
    runs,
    splitmix64_mix,
    value_counts,
)
from lakescope.llm.text import ROW_BYTES, SLICE_BYTES, lower_words

BLOCKS_PER_SHARD = 4

SHINGLE_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, shingles binary"
)


def shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one `SHINGLE_SETS_SCHEMA` row for each row of `docs` (doc_id, text) with a non-null id.

    `digest` identifies the set, `shingles` holds its sorted 64-bit hashes, and `prefix` holds the prefix hashes that
    also occur in another document. A set with an empty prefix cannot match any other. To save space, `prefix` and
    `shingles` are null for such sets, and for duplicates of a set with a smaller id in the same block.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text").filter(
        col("doc_id").isNotNull()
    )
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    num_shards = math.ceil(num_blocks / BLOCKS_PER_SHARD)
    num_partitions = max(
        num_shards, min(num_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    )

    def group_by_block():
        bucketed = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
        return bucketed.repartition(num_partitions, "block").groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        distinct_hashes, counts = value_counts(
            _hash_shingles(block["text"].combine_chunks(), shingle_size)[0]
        )
        shard_ids = ((distinct_hashes >> 32) * np.uint64(num_shards) >> 32).astype(
            np.int64
        )
        starts, lengths = runs(shard_ids)
        return pa.table(
            {
                "shard": shard_ids[starts],
                "block": pa.repeat(block["block"][0], len(starts)),
                "keys": _to_binary_array(distinct_hashes.astype(np.uint32), lengths),
                "counts": _to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), lengths
                ),
            }
        )

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        bands = _from_binary_array(responses.sort_by("shard")["bands"], np.uint8)
        return _build_set_rows(block.sort_by("doc_id"), bands, shingle_size, threshold)

    requests = group_by_block().applyInArrow(
        build_requests, "shard long, block long, keys binary, counts binary"
    )
    responses = requests.repartition(num_shards, "shard").groupBy("shard")
    responses = responses.applyInArrow(
        _compute_frequency_bands, "shard long, block long, bands binary"
    ).repartition(num_partitions, "block")
    return (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_sets, SHINGLE_SETS_SCHEMA)
    )


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    byte_offsets = (offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _from_binary_array(column: pa.ChunkedArray, dtype: type[np.generic]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text."""
    terms = lower_words(texts)
    lengths = terms.lengths
    bounds = offsets(terms.lengths)
    # Zero-pad each text so that shingles never span texts and a short text still yields one full shingle.
    padded = np.insert(terms.hashes(), np.repeat(bounds[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64_mix(hashes + padded[offset : offset + len(hashes)])

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    hashes = hashes[
        concat_ranges(bounds[:-1] + shingle_size * np.arange(len(lengths)), counts)
    ]
    bounds = offsets(counts)
    for doc_hashes in np.split(hashes, bounds[1:-1]):
        doc_hashes.sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[bounds] = True
    return hashes[is_run_start[:-1]], np.diff(offsets(is_run_start)[bounds])


def _compute_frequency_bands(questions: pa.Table) -> pa.Table:
    """Return the log2 document frequency band of each requested shingle: 0 for one document, 1 for two or three, etc.

    Shingles in the same shard whose low 32 bits collide are counted together, and each block contributes at most
    255. This shifts some bands, but consistently across documents and never to 0. Results are exact under any such
    order.
    """
    keys = _from_binary_array(questions["keys"], np.uint32)
    counts = _from_binary_array(questions["counts"], np.uint8)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts, lengths = runs(indexed_keys >> 32)
    bands = np.empty(len(order), np.uint8)
    bands[order] = np.repeat(
        np.log2(np.add.reduceat(counts[order], starts, dtype=np.int64)), lengths
    )
    request_sizes = pc.binary_length(questions["counts"]).to_numpy()
    return questions.select(["shard", "block"]).append_column(
        "bands", _to_binary_array(bands, request_sizes)
    )


def _build_set_rows(
    block: pa.Table, distinct_bands: np.ndarray, shingle_size: int, threshold: Fraction
) -> pa.Table:
    hashes, sizes = _hash_shingles(block["text"].combine_chunks(), shingle_size)
    bands = distinct_bands[np.unique(hashes, return_inverse=True)[1]]
    split_indices = offsets(sizes)[1:-1]
    digests = []
    prefixes = []
    serialized_sets = []
    seen = set()
    for shingles, doc_bands in zip(
        np.split(hashes, split_indices), np.split(bands, split_indices)
    ):
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        num_singletons = len(shingles) - np.count_nonzero(doc_bands)
        is_candidate = (
            num_singletons < min(prefix_length, len(shingles)) and digest not in seen
        )
        seen.add(digest)
        digests.append(digest)
        if is_candidate:
            prefixes.append(
                shingles[
                    np.argsort(doc_bands, kind="stable")[num_singletons:prefix_length]
                ].view(np.int64)
            )
            serialized_sets.append(shingles.tobytes())
        else:
            prefixes.append(None)
            serialized_sets.append(None)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shingles": pa.array(serialized_sets, pa.binary()),
        }
    )
