"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes each group in a single task. `OrderedGroups` detects oversized groups and
range-partitions them into slices by sort order. The window runs within each slice, and accumulated state is
carried across slices through a summary table with one row per slice. A group holding a third of the rows is
therefore processed by a third of the tasks. If no group is oversized, only a standard window is used.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    equal_null,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lakescope.functions.lists import collect_in_order
from lakescope.operators.joins import top_n_per_key

SLICES_PER_CORE = 4
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 1 << 13
SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so it can be evaluated across slices."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the rows of a single slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the state that other slices need. Receives the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the state carried into a slice from the group's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Combines the `within` and `across` values into the row's result."""
    tail: int | None = None
    """If set, limits the summary to this many rows at the end of each slice."""


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(_FIRST, -1))


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return SlicedWindowFunction(
        lambda window: row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        _sum_before,
        _null_safe_add,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        lambda _: F.sum(value),
        _sum_before,
        _null_safe_add,
    )


def _window_max(value: Column | str, frame_end: int) -> SlicedWindowFunction:
    def max_over_frame(column: Column | str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(_FIRST, frame_end))

    return SlicedWindowFunction(
        lambda window: max_over_frame(value, window),
        lambda _: F.max(value),
        max_over_frame,
        greatest,
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum non-null value over all preceding rows."""
    return _window_max(value, -1)


def group_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum non-null value over the entire group."""
    return _window_max(value, _LAST)


def _offset_value(
    value: Column | str,
    offset_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    """Build a lag or lead function. The value is wrapped in a struct to distinguish a null from a missing row."""
    wrapped = named_struct(lit("value"), value)
    return SlicedWindowFunction(
        offset_func(wrapped).over,
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, window: offset_func(summary).over(window),
        lambda own, carried: coalesce(own, carried)["value"],
    )


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row."""
    return _offset_value(value, lag, max_by)


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row."""
    return _offset_value(value, lead, min_by)


def trailing(value: Column | str, n: int) -> SlicedWindowFunction:
    """Collect the values of up to `n` immediately preceding rows, oldest first. Values must not be null."""

    def prepend_carried(own: Column, carried: Column) -> Column:
        combined = array_compact(concat(coalesce(carried, array()), own))
        last_n = F.slice(combined, greatest(size(combined) - n + 1, lit(1)), n)
        return when(isnull(get(own, 0)), last_n).otherwise(own)

    return SlicedWindowFunction(
        lambda window: array(
            *[lag(value, offset).over(window) for offset in range(n, 0, -1)]
        ),
        lambda sort_key: collect_in_order(value, sort_key),
        lambda summary, window: flatten(
            collect_list(summary).over(window.rowsBetween(-n, -1))
        ),
        prepend_carried,
        tail=n,
    )


class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending (nulls first) by `order_by`, which should have few ties.

    `reference_df` is sampled to choose slice boundaries. These only balance the load and never affect results, so
    any cheap DataFrame with a similar distribution works. The boundaries are embedded in the plan as a literal,
    so slice assignment is deterministic across task retries.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self.keys, self.order = list(keys), list(order_by)
        self._group = xxhash64(lit(0), *keys)
        sort_keys_df = reference_df.select(*keys, *order_by)
        bounds = self._even_cuts(sort_keys_df)
        # A group with a single boundary is no larger than two slices, so it is not split.
        bounds_per_group = Counter(bound["group"] for bound in bounds)
        self._large_groups = {
            group for group, count in bounds_per_group.items() if count > 1
        }
        split_points = [
            bound["place"] for bound in bounds if bound["group"] in self._large_groups
        ]
        self._cuts = sort_array(
            from_json(
                lit(json.dumps(split_points)),
                ArrayType(sort_keys_df.schema),
                _MICROSECOND_FORMAT_OPTIONS,
            )
        )
        self._search_steps = len(split_points).bit_length()

    def annotate(
        self, rows: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function. The result may keep a slice column, saving later calls a shuffle."""
        if not self._large_groups:
            group_window = Window.partitionBy(
                *self.keys or [_single_partition_key(self.order[0])]
            ).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: func.combine(func.within(group_window), lit(None))
                    for name, func in window_funcs.items()
                }
            )

        rows = rows if _SLICE_COLUMN in rows.columns else self._with_slice(rows)
        slice_keys = [_SLICE_COLUMN, *self.keys]
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        partial_df = rows.withColumns(
            {f"_own_{name}": func.within(window) for name, func in window_funcs.items()}
        )
        carried = self._carried(rows, window_funcs).withColumnsRenamed(
            {name: f"_at_{name}" for name in slice_keys}
        )
        # Safe to broadcast: one row per boundary plus one per large group, so fewer than 2 * MAX_SLICES rows.
        joined_df = partial_df.join(
            broadcast(carried),
            [equal_null(name, f"_at_{name}") for name in slice_keys],
            "left",
        )
        result_cols = [
            func.combine(col(f"_own_{name}"), col(f"_carried_{name}")).alias(name)
            for name, func in window_funcs.items()
        ]
        return joined_df.select(*rows.columns, *result_cols)

    def _even_cuts(self, sort_keys_df: DataFrame) -> list[dict]:
        """Sample up to MAX_SLICES boundaries, evenly spaced in sort order, each with its group hash."""
        total_rows = sort_keys_df.count()
        target_slices = max(
            SLICES_PER_CORE * sort_keys_df.sparkSession.sparkContext.defaultParallelism,
            total_rows // MAX_SLICE_ROWS,
        )
        num_slices = min(target_slices, total_rows // MIN_SLICE_ROWS, MAX_SLICES)
        if num_slices <= 2:
            return []
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / total_rows)
        stride = math.ceil(total_rows * fraction / num_slices)
        entry = struct(
            struct(*sort_keys_df.columns).alias("place"), self._group.alias("group")
        )
        bounds = F.filter(
            sort_array(collect_list(entry)), lambda _, i: i % stride == stride // 2
        )
        return json.loads(
            sort_keys_df.sample(fraction, seed=0)
            .agg(to_json(bounds, _MICROSECOND_FORMAT_OPTIONS))
            .first()[0]
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before each row.

        The binary search is unrolled into one projection per step so that it supports code generation.
        """
        sort_key = struct(*self.keys, *self.order)
        search_df = rows.withColumns(
            {"_place": sort_key, "_cuts": self._cuts, _SLICE_COLUMN: lit(0)}
        )
        for bit in reversed(range(self._search_steps)):
            next_index = f"{_SLICE_COLUMN} + {1 << bit}"
            step = expr(
                f"if(get(_cuts, {next_index} - 1) <= _place, {next_index}, {_SLICE_COLUMN})"
            )
            search_df = search_df.withColumn(_SLICE_COLUMN, step)
        return search_df.drop("_place", "_cuts")

    def _carried(
        self, rows: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the state carried into each slice of a large group from the group's other slices."""
        slice_keys = [_SLICE_COLUMN, *self.keys]
        rows = rows.filter(self._group.isin(self._large_groups))
        tail_sizes = {func.tail for func in window_funcs.values()}
        if len(tail_sizes) > 1:
            raise ValueError(
                "measures that look back a fixed number of rows need a call of their own"
            )
        if tail_size := tail_sizes.pop():
            rows = top_n_per_key(
                rows, slice_keys, [desc(name) for name in self.order], tail_size
            )
        summaries = rows.groupBy(*slice_keys).agg(
            *[
                func.summary(struct(*self.order)).alias(f"_summary_{name}")
                for name, func in window_funcs.items()
            ]
        )
        window = Window.partitionBy(
            *self.keys or [_single_partition_key(_SLICE_COLUMN)]
        ).orderBy(_SLICE_COLUMN)
        return summaries.select(
            *slice_keys,
            *[
                func.across(col(f"_summary_{name}"), window).alias(f"_carried_{name}")
                for name, func in window_funcs.items()
            ],
        )


def _single_partition_key(column: str) -> Column:
    """Return a constant partition key for small inputs, avoiding Spark's warning about unpartitioned windows."""
    return pmod(F.hash(column), lit(1))
