"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Each dimension has a list of the candidates, sorted by descending magnitude. The lists are scanned in lockstep.
The scanned entries give every candidate a partial score, and the magnitudes at the current depth give upper and
lower bounds on the remainder. A query terminates once no candidate outside its top k has an upper bound that
reaches the k-th lower bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lakescope.operators.joins import top_n_per_key

QUERY_BATCH_SIZE = 128


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` highest inner products, or all if there are fewer.

    Both inputs have vec_id and an integer array `vector`. They are hash-partitioned into blocks of about
    `block_rows` rows. Each pair of blocks is searched by one task, which emits only its local top results. Ties are
    broken by the smaller vec_id. With `exclude_self`, a query never matches the candidate with the same id.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded. Duplicate ids
    are resolved by keeping the greatest vector. Scores must fit in a long. If either input is empty, so is the
    result; other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        deduplicated = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        bucketed = deduplicated.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k + exclude_self
        )

    local_top_k = (
        group_by_block_pair(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_self:
        local_top_k = local_top_k.filter("query_id != vec_id")
    ranked = top_n_per_key(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("_rank").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_vecs = _to_matrix(queries)
    cand_vecs = _to_matrix(candidates)
    n_dims = min(query_vecs.shape[1], cand_vecs.shape[1])
    query_vecs = query_vecs[:, :n_dims]
    cand_vecs = cand_vecs[:, :n_dims]
    # Doubles are fastest to multiply and are exact below 2^53; fall back to Python integers beyond that.
    score_bound = np.abs(query_vecs.astype(float)).max(axis=0, initial=1) @ np.abs(
        cand_vecs.astype(float)
    ).max(axis=0, initial=1)
    dtype = float if (score_bound + 1) * (len(cand_vecs) + 1) < 2**52 else object
    query_vecs = query_vecs.astype(dtype)
    cand_vecs = cand_vecs.astype(dtype)

    sorted_lists = SortedLists(cand_vecs)
    top_indices = np.zeros((len(query_vecs), min(k, len(cand_vecs))), np.int64)
    scores = np.zeros_like(top_indices)
    for start in range(0, len(query_vecs) if len(cand_vecs) else 0, QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        top_indices[batch], _ = sorted_lists.best(
            query_vecs[batch], top_indices.shape[1]
        )
        scores[batch] = (
            cand_vecs[top_indices[batch]] * query_vecs[batch, None, :]
        ).sum(axis=2)
    return pa.table(
        {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), top_indices.shape[1]),
            "vec_id": candidates["vec_id"].to_numpy()[top_indices.ravel()],
            "score": scores.ravel(),
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class SortedLists:
    """One list of (row, value) entries per column of `vectors`, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices (unordered, ties broken by lower index) and its scan depth."""
        n_rows, n_dims = self._values.shape
        top_indices = np.zeros((len(queries), k), np.int64)
        depths = np.zeros(len(queries), np.int64)
        seen_values = np.zeros_like(self._values)
        is_unseen = np.ones((n_rows, n_dims), bool)
        active_queries = np.arange(len(queries))
        candidates = np.arange(n_rows)
        depth = 0
        while len(active_queries):
            # Each iteration scans half of the remaining entries in each list.
            scan_range = slice(depth, depth := depth + (n_rows - depth + 1) // 2)
            np.put_along_axis(
                seen_values, self._rows[scan_range], self._values[scan_range], axis=0
            )
            np.put_along_axis(is_unseen, self._rows[scan_range], False, axis=0)
            frontier = np.abs(self._values[min(depth, n_rows - 1)])

            # Scale the scores so that the row index can act as a tiebreaker.
            scaled_queries = queries[active_queries] * n_rows
            partial_scores = scaled_queries @ seen_values[candidates].T - candidates
            error_bound = np.abs(scaled_queries) @ (is_unseen[candidates] * frontier).T
            threshold = np.partition(partial_scores - error_bound, -k, axis=1)[:, [-k]]
            qualifies = partial_scores + error_bound >= threshold

            done = qualifies.sum(axis=1) == k
            top_indices[active_queries[done]] = candidates[
                np.nonzero(qualifies[done])[1]
            ].reshape(-1, k)
            depths[active_queries[done]] = depth
            active_queries = active_queries[~done]
            candidates = candidates[qualifies[~done].any(axis=0)]
        return top_indices, depths
