"""Expressions that derive file metadata from a path without opening the file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    concat,
    contains,
    greatest,
    instr,
    left,
    length,
    lit,
    lower,
    replace,
    rtrim,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# File extensions that a scan tries to read.
SUPPORTED_EXTENSIONS = (".csv", ".tsv", ".parquet", ".json", ".delta", ".avro", ".orc")


def _normalize_separators(path: Column | str) -> Column:
    return replace(path, lit("\\"), lit("/"))


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash or backslash."""
    return substring_index(_normalize_separators(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent path with backslashes normalized to slashes, or an empty string for a bare file name."""
    return left(_normalize_separators(path), length(path) - length(file_name(path)) - 1)


def file_extension(name: Column | str) -> Column:
    """Return the last extension in lowercase, including the dot, or an empty string if the name has no dot."""
    suffix = lower(concat(lit("."), substring_index(name, ".", -1)))
    return when(contains(name, lit(".")), suffix).otherwise("")


def is_supported(extension: Column) -> Column:
    return extension.isin(*SUPPORTED_EXTENSIONS)


def format_label(extension: Column) -> Column:
    """Return the file format for an extension, or null if it is unsupported."""
    return when(is_supported(extension), substr(extension, lit(2)))


def strip_trailing_slashes(name: Column | str) -> Column:
    return rtrim(name, lit("/"))


def folder_segments(path: Column | str) -> Column:
    """Return the names of a file's ancestor directories, starting from the root."""
    return split(parent_folder(path), "/")


def ancestor_paths(path: Column | str) -> Column:
    """Return the paths of a file's ancestor directories, starting from the root. Splits on forward slashes only."""
    depths = sequence(lit(0), size(split(path, "/")) - 1)
    return transform(
        depths, lambda depth: call_function("substring_index", path, lit("/"), depth)
    )


def _is_partition(segment: Column) -> Column:
    return instr(segment, "=") > 1


def partition_segments(segments: Column | str) -> Column:
    """Return the Hive-style `column=value` partition segments of a path."""
    return F.filter(segments, _is_partition)


def partition_columns(segments: Column | str) -> Column:
    """Return the partition column names from the `column=value` segments, in path order."""
    return transform(
        partition_segments(segments), lambda segment: substring_index(segment, "=", 1)
    )


def table_root(segments: Column | str) -> Column:
    """Return the parent path of the first `column=value` partition segment."""
    first_partition_pos = array_position(transform(segments, _is_partition), True)
    return array_join(
        F.slice(segments, 1, greatest(first_partition_pos - 1, lit(0)).cast("int")), "/"
    )
