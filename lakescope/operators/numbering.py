"""Assign sequential IDs without moving all rows to a single partition."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from lakescope.session import materialize

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33
_LEAST_BIGINT = -(2**63)
_GREATEST_BIGINT = 2**63 - 1
_BUCKET_BITS = 52


def max_used_id(id_col: str, current_max: int = 0) -> Column:
    """Return an aggregate expression for the highest ID in use, including `current_max`."""
    return greatest(F.max(id_col), lit(current_max))


def assign_sequential_ids(
    df: DataFrame, id_col: str, after: int = 0, existing_df: DataFrame | None = None
) -> tuple[DataFrame, range]:
    """Return `df` materialized with consecutive IDs from `after + 1` in arbitrary order, and the assigned ID range.

    The rows are not shuffled: only one row count per partition is collected. If the IDs would overflow a bigint,
    they are allocated from the largest gap in the `id_col` column of `existing_df`.
    """
    materialized_df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    counts = dict(materialized_df.groupBy(partition_id).count().collect())
    total_rows = sum(counts.values())
    free_ids = range(after + 1, _GREATEST_BIGINT + 1)
    if free_ids.stop - free_ids.start <= total_rows and existing_df is not None:
        free_ids = _find_unused_id_range(existing_df, id_col)
    if free_ids.stop - free_ids.start <= total_rows:
        raise OverflowError(f"{id_col} has no room for {total_rows} more numbers")
    offsets = list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))),
            initial=free_ids.start,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    row_id = offset + col("_id") % (1 << _ROW_BITS)
    return (
        materialized_df.select(row_id.alias(id_col), *df.columns),
        free_ids[:total_rows],
    )


def _find_unused_id_range(df: DataFrame, id_col: str) -> range:
    """Find a large range of unused IDs from the min and max ID in each of 4,096 buckets."""
    buckets = df.groupBy(shiftright(id_col, _BUCKET_BITS)).agg(
        F.min(id_col), F.max(id_col)
    )
    bounds = [
        _LEAST_BIGINT - 1,
        *(bound for _, *min_max in sorted(buckets.collect()) for bound in min_max),
        _GREATEST_BIGINT + 1,
    ]
    lower, upper = max(zip(bounds[::2], bounds[1::2]), key=lambda gap: gap[1] - gap[0])
    return range(lower + 1, upper)
