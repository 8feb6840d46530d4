"""Expressions over a file's `column_stats`, an array of (column_name, column_type, null_count) structs.

Spark interprets lambdas element by element, which is slow. Most files already have normalized column names
(lowercase ASCII, non-null and unique), so several expressions check for that first and skip the transformation.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    concat,
    from_json,
    isnotnull,
    lit,
    lower,
    regexp_like,
    sha2,
    size,
    sort_array,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from lakescope.functions.evaluation import once
from lakescope.functions.numbers import rounded_percent

COLUMN_STATS_TYPE = (
    "array<struct<column_name:string,column_type:string,null_count:bigint>>"
)
FINGERPRINT_DIGITS = 12

# The fields of `column_stats` as separate arrays. Parquet column pruning reads only those that a query references.
NAMES = "column_stats.column_name"
TYPES = "column_stats.column_type"
NULL_COUNTS = "column_stats.null_count"

# One null in this many rows is exactly 0.005 percent, the highest null rate that still rounds to 0.00.
_ROWS_PER_TOLERATED_NULL = 20_000
# Java's regex engine matches enumerated characters faster than ranges.
_LOWER_CASE_PATTERN = rf"\A[{ascii_lowercase}{digits}_ .]*\z"


def packed(strings: Column | str) -> Column:
    """Serialize a string array to JSON, which is much cheaper to shuffle, sort and group by."""
    return to_json(strings)


def unpacked(json_col: Column | str) -> Column:
    """Deserialize a string array that was serialized by `packed`."""
    return from_json(json_col, "array<string>")


def entries(**arrays: Column | str) -> Column:
    """Zip equal-length arrays into an array of structs, using the keywords as field names."""
    return arrays_zip(
        *[
            (F.col(col) if isinstance(col, str) else col).alias(name)
            for name, col in arrays.items()
        ]
    )


def _are_lower_case(names: Column | str) -> Column:
    return regexp_like(
        array_join(names, "", null_replacement="?"), lit(_LOWER_CASE_PATTERN)
    )


def _are_distinct(names: Column | str) -> Column:
    return size(array_distinct(names)) == size(names)


def lower_case_names(names: Column | str) -> Column:
    """Return the non-null names in lowercase."""
    lowercased = transform(array_compact(names), lambda name: lower(name))
    return call_function("if", _are_lower_case(names), names, lowercased)


def name_set(names: Column | str) -> Column:
    """Return the distinct lowercased names, sorted."""
    return sort_array(array_distinct(lower_case_names(names)))


def schema_fingerprint(names: Column | str) -> Column:
    """Return a short hash of the column names that ignores order and case."""
    joined_names = array_join(sort_array(lower_case_names(names)), "|")
    return substring(sha2(joined_names, 256), 1, FINGERPRINT_DIGITS)


def filter_named_columns(stats: Column | str) -> Column:
    """Return the entries with a non-null `column_name`."""
    return F.filter(stats, lambda entry: isnotnull(entry.column_name))


def format_typed_names(names: Column | str, types: Column | str) -> Column:
    """Format each column as `name: type`, or null if its name is null."""
    return zip_with(
        names,
        types,
        lambda name, dtype: concat(name, lit(": "), coalesce(dtype, lit(""))),
    )


def deduplicate_by_name(stats: Column) -> Column:
    """Deduplicate entries by `column_name`, keeping the first occurrence."""

    def keep_first(arr: Column) -> Column:
        names = arr.column_name
        deduplicated = F.filter(
            arr, lambda entry, i: array_position(names, entry.column_name) == i + 1
        )
        return when(_are_distinct(names), arr).otherwise(deduplicated)

    return once(stats, keep_first)


def distinct_columns(names: str, **fields: Column | str) -> Column:
    """Build structs of the lowercased `column_name` and `fields`, keeping the first occurrence of each name."""
    original = entries(column_name=names, **fields)
    lowercased = entries(
        column_name=transform(names, lambda name: lower(name)), **fields
    )
    is_normalized = _are_lower_case(names) & _are_distinct(names)
    return when(is_normalized, original).otherwise(
        deduplicate_by_name(filter_named_columns(lowercased))
    )


def tolerated_nulls(row_count: Column | str, *, any_null: bool = False) -> Column:
    """Return the highest null count treated as no nulls: the most that rounds to 0.00 percent, or 0 if `any_null`."""
    return (
        lit(0)
        if any_null
        else call_function("div", row_count, lit(_ROWS_PER_TOLERATED_NULL))
    )


def columns_with_nulls(
    names: Column | str, null_counts: Column | str, threshold: Column
) -> Column:
    """Return the names of the columns whose null count exceeds `threshold`."""
    return array_compact(
        zip_with(names, null_counts, lambda name, count: when(count > threshold, name))
    )


def null_percentage(null_count: Column, row_count: Column | str) -> Column:
    """Return the null percentage as a two-place decimal, or null if the count is missing or negative."""
    return when(null_count > 0, rounded_percent(null_count, row_count)).when(
        null_count == 0, 0
    )
