"""Size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` distinct `doc_id` values with the smallest hashes, marked for broadcast.

    The sample is uniform and independent of the input partitioning.
    """
    ids = df.select("doc_id").filter(col("doc_id").isNotNull()).distinct()
    return broadcast(ids.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
