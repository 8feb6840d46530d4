"""Prevent Spark from re-evaluating expensive expressions.

The optimizer inlines an expression into every filter and lambda that references it, and eliminates a `distinct`
whose only purpose was to reduce the number of rows the expression is evaluated on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, transform


def once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(expr)`, evaluating `expr` once per row even if `fn` references it inside a lambda."""
    return get(transform(array(expr), fn), 0)


def optimization_barrier(expr: Column) -> Column:
    """Wrap a `select` expression so that the optimizer cannot move filters or aggregates across it."""
    return explode(array(expr))


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown."""
    return (
        rows.withColumn("_kept", optimization_barrier(condition))
        .filter("_kept")
        .drop("_kept")
    )
