"""An exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Identical sets are deduplicated, and sets with the same prefix and size form a group that is filtered as a unit.
Groups are partitioned into bounded tiles that co-locate near-duplicates. Only tiles that share a prefix shingle are
paired. Within a tile pair, pairs of groups that pass the length and prefix filters are expanded to their members and
verified. Each task emits only link counts and a spanning forest, so document pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakescope.llm.arrays import groups
from lakescope.llm.shingles import shingle_sets
from lakescope.llm.text import SLICE_BYTES
from lakescope.operators.components import connected_components
from lakescope.operators.joins import lookup
from lakescope.session import materialize, materialize_with_cleanup

SHINGLES_PER_SET_IN_TILE = 1000


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 500,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every row of `docs` (doc_id, text).

    A document's shingle set holds its distinct sequences of `words` lower-cased words, or its whole text if that is
    shorter. Two documents are linked if the Jaccard similarity of their sets is at least `threshold`, with shingles
    compared by 64-bit hash. `component_id` is the minimum id in the connected component. `tile_sets` and
    `block_bytes` bound task memory and do not affect the result.

    Texts that are null or contain no words have no links. Rows with a null id are dropped. Duplicate rows count as
    copies of each other, and rows with the same id belong to the same component. Empty input gives empty output;
    other columns are ignored.
    """
    ratio = Fraction(str(threshold))
    if words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    sets = shingle_sets(docs, words, ratio, block_bytes)
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _join_similar_sets(materialize(sets), ratio, tile_sets),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Ties on id are broken by the text that sorts first. Rows with a null id are dropped.
    """
    components = jaccard_join(docs, words, threshold)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    rows_by_id = docs.join(canonical_ids, "doc_id", "left_semi").groupBy("doc_id")
    return rows_by_id.agg(min_by(struct("*"), struct("text")).alias("row")).select(
        "row.*"
    )


def _join_similar_sets(sets: DataFrame, ratio: Fraction, tile_sets: int) -> DataFrame:
    doc_digests = sets.select("doc_id", "size", "digest")
    group_key = when(col("prefix").isNotNull(), xxhash64("size", "prefix"))
    distinct_sets = materialize(
        sets.groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.max(group_key).alias("group"),
        )
        .filter(col("group").isNotNull())
    )
    prefixes = (
        sets.filter("prefix IS NOT NULL")
        .select(group_key.alias("group"), "size", "prefix")
        .distinct()
    )
    assignments = _assign_tile_pairs(distinct_sets, prefixes, ratio, tile_sets)
    set_contents = (
        sets.filter("shingles IS NOT NULL")
        .withColumnRenamed("doc_id", "first_id")
        .drop("size")
    )

    def verify(tile_pair: pa.Table) -> pa.Table:
        return _verify(tile_pair, ratio)

    tile_pairs = assignments.join(set_contents, ["first_id", "digest"]).groupBy(
        "meeting"
    )
    matches = materialize(
        tile_pairs.applyInArrow(
            verify, "digest binary, first_id long, root_id long, links long"
        )
    )

    link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
    set_stats = distinct_sets.select("digest", "first_id", "copies").join(
        link_counts, "digest", "left"
    )
    doc_stats = materialize(lookup(doc_digests, set_stats, ["digest"]))
    duplicate_edges = doc_stats.filter("first_id != doc_id").select(
        "first_id", "doc_id"
    )
    edges = (
        matches.filter("first_id != root_id")
        .select("first_id", "root_id")
        .union(duplicate_edges)
    )
    return doc_stats.join(_min_component_ids(edges), "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
    )


def _assign_tile_pairs(
    distinct_sets: DataFrame, prefixes: DataFrame, ratio: Fraction, tile_sets: int
) -> DataFrame:
    """Replicate each distinct set once per tile pair (`meeting`) that includes its tile, tagged with its `side`.

    A group's anchor is its prefix shingle that occurs in the most groups. Sets with the same anchor are split into as
    many tiles as their count and size require. Side 0 means the tile is paired with itself.
    """
    postings = materialize(
        prefixes.select("group", "size", explode("prefix").alias("shingle"))
    )
    shared = lookup(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    anchors = materialize(
        shared.groupBy("group").agg(
            max_by("shingle", struct("count", "shingle")).alias("anchor")
        )
    )

    bounds = (
        postings.join(anchors, "group")
        .groupBy("shingle", "anchor")
        .agg(F.min("size"), F.max("size"))
    )
    left = bounds.toDF("shingle", "anchor", "least", "most")
    right = bounds.toDF("shingle", "other", "low", "high")
    length_filter = (
        col("high") * ratio.denominator >= col("least") * ratio.numerator
    ) & (col("most") * ratio.denominator >= col("low") * ratio.numerator)
    anchor_pairs = (
        left.join(right, "shingle").filter(length_filter).select("anchor", "other")
    )

    anchored = distinct_sets.join(anchors, "group", "left").withColumn(
        "anchor", coalesce("anchor", "group")
    )
    load = F.sum(greatest(lit(1), col("size") / SHINGLES_PER_SET_IN_TILE))
    tile_counts = materialize(
        anchored.groupBy("anchor").agg(
            least(ceil(load / tile_sets), count("*")).alias("parts")
        )
    )
    anchor_pairs = anchor_pairs.union(tile_counts.select("anchor", "anchor")).distinct()
    paired_tiles = anchor_pairs.join(
        tile_counts.toDF("other", "other_parts"), "other"
    ).join(tile_counts, "anchor")
    paired_tiles = paired_tiles.withColumn(
        "other_part", explode(sequence(lit(0), col("other_parts") - 1))
    )

    tile = array("anchor", pmod(xxhash64("digest"), "parts"))
    other_tile = array("other", "other_part")
    return anchored.join(paired_tiles, "anchor").select(
        *distinct_sets.columns,
        concat(least(tile, other_tile), greatest(tile, other_tile)).alias("meeting"),
        when(tile < other_tile, 1)
        .when(tile > other_tile, 2)
        .otherwise(0)
        .alias("side"),
    )


def _verify(tile_pair: pa.Table, ratio: Fraction) -> pa.Table:
    """Verify a tile pair's candidates and return each matched set's linked document count and spanning forest root."""
    # Sort so that a retried task produces the same spanning forest.
    tile_pair = tile_pair.sort_by("digest")
    side, size, copies, ids = (
        tile_pair[name].to_numpy() for name in ("side", "size", "copies", "first_id")
    )
    _, first_rows, group_ids = np.unique(
        tile_pair["group"].to_numpy(), return_index=True, return_inverse=True
    )
    prefix_bits = _to_bitsets(
        [tile_pair["prefix"][row].values.to_numpy() for row in first_rows]
    )
    shingle_bits = _to_bitsets(
        [
            np.frombuffer(shingles, np.int64)
            for shingles in tile_pair["shingles"].to_pylist()
        ]
    )

    link_counts = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    left_rows = np.flatnonzero(side < 2)
    right_rows = np.flatnonzero(side != 1)
    for probe_group, indices in groups(group_ids[left_rows]):
        probe_size = size[first_rows[probe_group]]
        sizes = size[first_rows]
        is_candidate = (
            np.minimum(sizes, probe_size) * ratio.denominator
            >= np.maximum(sizes, probe_size) * ratio.numerator
        )
        is_candidate[is_candidate] = (
            prefix_bits[is_candidate] & prefix_bits[probe_group]
        ).any(axis=1)
        # Members of a group share their whole prefix, even if its bitset is empty because no other group overlaps it.
        is_candidate[probe_group] = True
        candidates = right_rows[is_candidate[group_ids[right_rows]]]
        for probe in left_rows[indices]:
            targets = candidates if side[probe] else candidates[candidates > probe]
            overlap = np.bitwise_count(shingle_bits[targets] & shingle_bits[probe]).sum(
                axis=1, dtype=np.int64
            )
            matched = targets[
                overlap * ratio.denominator
                >= (size[targets] + size[probe] - overlap) * ratio.numerator
            ]
            if len(matched):
                link_counts[probe] += copies[matched].sum()
                link_counts[matched] += copies[probe]
                should_merge = np.zeros(len(ids), bool)
                should_merge[root[matched]] = True
                root[should_merge[root]] = root[probe]
    result = pa.table(
        {
            "digest": tile_pair["digest"],
            "first_id": ids,
            "root_id": ids[root],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _to_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per value that occurs in at least two sets."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    bits = (np.cumsum(counts > 1) - 1)[codes[is_shared]].astype(np.uint64)
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        is_shared
    ]
    bitsets = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        set_indices * bitsets.shape[1] + (bits // 64).astype(np.intp),
        1 << bits % 64,
    )
    return bitsets


def _min_component_ids(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for every node in `edges`, labelling each component with its minimum id."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(components, min_ids, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )
