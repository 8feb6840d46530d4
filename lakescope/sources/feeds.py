"""Read feeds: a base directory with one subdirectory of Parquet files per table.

A feed is a file set with two extra columns: `table_name`, and `is_data`, which flags the table's data files.
The remaining rows only record that a table directory exists. Partitioned feeds also have a `partitions` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, inline, lit, size, substr, when

from lakescope.functions.paths import partition_segments
from lakescope.sources.columnar import (
    ColumnarSplit,
    count_encoded_values,
    to_sql_type,
    encode_tuples,
)
from lakescope.sources.files import (
    File,
    error_text,
    plan_file_splits,
    map_file_batches,
    map_files,
)
from lakescope.sources.listing import list_tree
from lakescope.sources.packed import select_packed_files
from lakescope.sources.partitions import partitions

_FOOTER_SCHEMA = (
    "table_name string, file_path string, file_size_bytes bigint, is_data boolean, row_count bigint, "
    "fields array<struct<column_key:string,name:string,type:string,nullable:boolean>>, "
    "partitions array<struct<key:string,value:string>>, error string"
)
_VALUE_COUNTS_SCHEMA = "table_name string, column_key string, counts array<struct<value:binary,rows:bigint>>"


def select_packed_feed(
    lake_df: DataFrame, base_path: str, table_name: str | None = None
) -> DataFrame:
    """Select the feed under `base_path` in a packed lake, optionally restricted to one table."""
    base_path = base_path.rstrip("/")
    files_df = select_packed_files(
        lake_df, f"{base_path}/{table_name}" if table_name else base_path
    )
    return _assign_files_to_tables(files_df.withColumn("is_dir", lit(False)), base_path)


def list_feed_files(
    spark: SparkSession,
    base_path: str,
    table_name: str | None = None,
    display_path: str | None = None,
    *,
    partitioned: bool = False,
) -> DataFrame:
    """List the feed under `base_path`. If `table_name` is given, only that table's directory is listed.

    If `partitioned` is set, files under `key=value` directories also count as data, and hidden files do not.
    """
    base_path, display_root = base_path.rstrip("/"), (display_path or base_path).rstrip(
        "/"
    )
    subpath, max_depth = (f"/{table_name}", 1) if table_name else ("", 2)
    max_depth = None if partitioned else max_depth
    tree_df = list_tree(
        spark,
        base_path + subpath,
        shown_as=display_root + subpath,
        max_depth=max_depth,
        needs_root=not table_name,
    )
    entries_df = tree_df if table_name else tree_df.filter(col("depth") > 0)
    return _assign_files_to_tables(
        entries_df.withColumnRenamed("list_error", "error"), display_root, partitioned
    )


def _assign_files_to_tables(
    entries_df: DataFrame, base_path: str, partitioned: bool = False
) -> DataFrame:
    segments = F.split(substr("file_path", lit(len(base_path) + 2)), "/")
    is_parquet = col("file_path").endswith(".parquet") & ~col("is_dir")
    table_entries_df = entries_df.filter(
        col("is_dir") | (size(segments) > 1)
    ).withColumn("table_name", get(segments, 0))
    if not partitioned:
        return table_entries_df.withColumn(
            "is_data", is_parquet & (size(segments) == 2)
        )
    subdirs = F.slice(segments, 2, size(segments) - when(col("is_dir"), 1).otherwise(2))
    is_valid_layout = size(partition_segments(subdirs)) == size(subdirs)
    is_data = is_parquet & is_valid_layout & ~element_at(segments, -1).rlike(r"\A[._]")
    return table_entries_df.withColumns(
        {
            "is_data": is_data,
            "partitions": when(is_data, partitions(subdirs)),
            "error": when(is_valid_layout, col("error")),
        }
    )


def read_footers(feed_df: DataFrame) -> DataFrame:
    """Return every feed row, adding `fields` and `row_count` for data files, or an `error` if the read fails.

    Physical columns with the same name as one of the file's partition columns are excluded.
    """

    def read_footer(file: File) -> Iterator[dict]:
        footer = {}
        try:
            if file["is_data"]:
                reader = ColumnarSplit(file)
                fields = [
                    (f.name.lower(), f.name, to_sql_type(f.type), f.nullable)
                    for f in reader.schema
                ]
                partition_keys = {
                    partition["key"] for partition in file.get("partitions") or ()
                }
                fields = [field for field in fields if field[0] not in partition_keys]
                footer = {"fields": fields, "row_count": reader.declared_rows}
        except Exception as error:
            footer = {"error": format_file_error(file, error)}
        yield footer

    return map_files(plan_file_splits(feed_df, whole=True), read_footer, _FOOTER_SCHEMA)


def read_column_values(files_df: DataFrame) -> DataFrame:
    """Return non-null value counts per record batch as (table_name, column_key, value, rows).

    `column_key` is the lowercase column name. If `files_df` has a `column_keys` array, only those columns are read.
    An unreadable file produces a row with a null `column_key` and the error message in `value`.
    """

    def read_split(split: File) -> Iterator[list]:
        reader = ColumnarSplit(split)
        selected_keys = split.get("column_keys")
        column_names = [
            name
            for name in reader.schema.names
            if selected_keys is None or name.lower() in selected_keys
        ]
        for batch in reader.batches(None if selected_keys is None else column_names):
            for key, column in _columns_by_lowercase_name(batch).items():
                if selected_keys is None or key in selected_keys:
                    yield _value_counts(split, key, column)

    return _read_values(files_df, read_split)


def read_key_values(files_df: DataFrame) -> DataFrame:
    """Like `read_column_values`, but count each file's composite key (`column_keys`), skipping keys with any null.

    All other columns are also read, to detect corrupt files.
    """

    def read_split(split: File) -> Iterator[list]:
        for batch in ColumnarSplit(split).batches():
            columns = _columns_by_lowercase_name(batch)
            if columns.keys() >= set(split["column_keys"]):
                key_columns = [columns[key] for key in split["column_keys"]]
                all_non_null = reduce(
                    pc.and_, [column.is_valid() for column in key_columns]
                )
                yield _value_counts(
                    split, "", encode_tuples(key_columns).filter(all_non_null)
                )

    return _read_values(files_df, read_split)


def _read_values(
    files_df: DataFrame, read_fn: Callable[[File], Iterator[list]]
) -> DataFrame:
    def try_read_split(split: File) -> Iterator[list]:
        try:
            yield from read_fn(split)
        except Exception as error:
            yield _value_counts(
                split, None, pa.array([format_file_error(split, error).encode()])
            )

    # Emit the table and column names once per batch, and let Spark repeat them when it explodes the counts.
    counts_df = map_file_batches(
        plan_file_splits(files_df), try_read_split, _VALUE_COUNTS_SCHEMA
    )
    return counts_df.select("table_name", "column_key", inline("counts"))


def _columns_by_lowercase_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Map lowercase names to columns, keeping the first column when names collide."""
    return {
        name.lower(): column
        for name, column in reversed(list(zip(batch.schema.names, batch.columns)))
    }


def _value_counts(split: File, column_key: str | None, values: pa.Array) -> list:
    counts = pa.StructArray.from_arrays(count_encoded_values(values), ["value", "rows"])
    labels = [
        pa.array([label], pa.string()) for label in (split["table_name"], column_key)
    ]
    return [*labels, pa.ListArray.from_arrays([0, len(counts)], counts)]


def format_file_error(file: File, error: Exception) -> str:
    """Format a table-level error message, prefixed with the path of the file that caused it."""
    return f"{file['file_path']}: {error_text(error)}"
