"""Helpers for array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    lit,
    named_struct,
    size,
    sort_array,
    when,
)

from lakescope.functions.evaluation import once


def null_if_empty(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return once(items, lambda arr: when(size(arr) > 0, arr))


def prepend_null(items: Column | str) -> Column:
    """Prepend a null element, which represents the parent row once the array is exploded."""
    return concat(array(lit(None)), coalesce(items, array()))


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate values into an array sorted by `order_by`. Use only for groups known to be small."""
    return sort_array(
        collect_list(named_struct(lit("order"), order_by, lit("value"), value))
    )["value"]
