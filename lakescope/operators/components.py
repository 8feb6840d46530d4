"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    get,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakescope.operators.joins import lookup
from lakescope.session import materialize, materialize_with_cleanup

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (node, component) for each node in the two-column `edges`. The component ID is an arbitrary member.

    In each iteration, every task contracts its partition's edges into star graphs, one bounded chunk at a time.
    A node in several stars links their centres, and those links form the smaller graph for the next iteration.
    Centres are chosen by hash, so a chain shrinks by a constant factor per iteration regardless of its node
    IDs, and a high-degree node shuffles one row per chunk rather than one per edge.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _contract_edges(edges, edges_per_chunk)
    )


def _contract_edges(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    node_type = edges.schema[0].dataType.simpleString()
    edges = edges.toDF("a", "b")

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_to_star_edges, _iter_chunks(batches, edges_per_chunk))

    mappings = []
    while not mappings or not edges.isEmpty():
        star_edges = (
            edges.distinct()
            # Sort so that a retried task builds the same chunks; otherwise links could be lost between attempts.
            .sortWithinPartitions("b", "a")
            .select(
                "a", "b", xxhash64("a").alias("a_hash"), xxhash64("b").alias("b_hash")
            )
            .mapInArrow(contract_partition, f"node {node_type}, centre {node_type}")
        )
        sorted_centres = sort_array(collect_set(struct(xxhash64("centre"), "centre")))
        centres = materialize(
            star_edges.groupBy("node").agg(sorted_centres["centre"].alias("centres"))
        )
        mappings.append(centres.select("node", get("centres", 0).alias("component")))
        edges = centres.select(
            get("centres", 0).alias("a"),
            explode(F.slice("centres", 2, size("centres"))).alias("b"),
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = lookup(
            mapping, components.toDF("component", "merged_into"), ["component"]
        )
        components = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def with_component(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`. An isolated node is its own component."""
    joined = lookup(
        nodes, connected_components(edges).toDF(node_column, "component"), [node_column]
    )
    return joined.withColumn("component", coalesce("component", node_column))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node of its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [edges["a_hash"].to_numpy(), edges["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[codes].reshape(2, -1)

    centre = np.arange(len(hash_order))
    while (unmerged := centre[a] != centre[b]).any():
        a, b = centre[a[unmerged]], centre[b[unmerged]]
        np.minimum.at(centre, np.maximum(a, b), np.minimum(a, b))
        while (centre[centre] != centre).any():
            centre = centre[centre]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch([nodes, nodes.take(centre)], names=["node", "centre"])
