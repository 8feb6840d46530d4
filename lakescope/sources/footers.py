"""Read column statistics from Parquet footers without scanning any data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakescope.sources.columnar import to_sql_type
from lakescope.sources.files import (
    File,
    error_text,
    plan_file_splits,
    map_files,
    filter_by_format,
    open_file,
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_STATISTICS_SCHEMA = (
    "file_path string, row_count bigint, "
    "columns array<struct<column_name:string,null_count:bigint,min_value:string,max_value:string>>, scan_error string"
)


def read_footer_statistics(files_df: DataFrame) -> DataFrame:
    """Return one row per Parquet file with its footer row count and top-level `columns`, or a `scan_error`.

    A statistic is null unless every non-empty row group provides it, and is always null for lists, maps and structs.
    Min and max values are returned as strings, for integer, decimal, date and string columns.
    """

    def read_footer(file: File) -> Iterator[dict]:
        try:
            reader = pq.ParquetFile(open_file(file))
            yield {
                "row_count": reader.metadata.num_rows,
                "columns": list(_columns(reader)),
            }
        except Exception as error:
            yield {"scan_error": error_text(error)}

    return map_files(
        plan_file_splits(filter_by_format(files_df, "parquet"), whole=True),
        read_footer,
        _STATISTICS_SCHEMA,
    )


def _columns(reader: pq.ParquetFile) -> Iterator[tuple]:
    footer, leaf_index = reader.metadata, 0
    row_groups = [
        group
        for group in map(footer.row_group, range(footer.num_row_groups))
        if group.num_rows
    ]
    for field in reader.schema_arrow:
        if pa.types.is_nested(field.type):
            yield field.name, None, None, None
        else:
            row_group_stats = [
                group.column(leaf_index).statistics for group in row_groups
            ]
            null_counts = [
                stats.null_count if stats is not None and stats.has_null_count else None
                for stats in row_group_stats
            ]
            stats_with_values = [
                stats
                for stats, null_count, group in zip(
                    row_group_stats, null_counts, row_groups
                )
                if null_count != group.num_rows
            ]
            yield field.name, (
                None if None in null_counts else sum(null_counts)
            ), *_get_min_max(stats_with_values, field.type)
        leaf_index += _count_leaf_columns(field.type)


def _count_leaf_columns(data_type: pa.DataType) -> int:
    """Return the number of Parquet leaf columns used to store this type."""
    return (
        sum(
            _count_leaf_columns(data_type.field(i).type)
            for i in range(data_type.num_fields)
        )
        if pa.types.is_nested(data_type)
        else 1
    )


def _get_min_max(
    row_group_stats: Sequence[pq.Statistics | None], data_type: pa.DataType
) -> list[str | None]:
    sql_type = to_sql_type(data_type)
    if not row_group_stats or any(
        stats is None or not stats.has_min_max for stats in row_group_stats
    ):
        return [None, None]
    if sql_type in ("string", "date"):
        # Compare raw values: UTF-8 bytes sort in code point order, and epoch days can exceed Python's date range.
        raw_bounds = [
            min(stats.min_raw for stats in row_group_stats),
            max(stats.max_raw for stats in row_group_stats),
        ]
        if sql_type == "date":
            return pa.array(raw_bounds, pa.date32()).cast(pa.string()).to_pylist()
        return [bound.decode(errors="replace") for bound in raw_bounds]
    if (
        sql_type.startswith("decimal")
        or sql_type in _INTEGER_TYPES
        and not pa.types.is_temporal(data_type)
    ):
        bounds = min(stats.min for stats in row_group_stats), max(
            stats.max for stats in row_group_stats
        )
        return [
            str(bound) if isinstance(bound, int) else f"{bound:f}" for bound in bounds
        ]
    return [None, None]
