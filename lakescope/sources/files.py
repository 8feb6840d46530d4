"""Utilities for splitting file sets and reading them in Spark tasks.

A file set is a DataFrame with one row per file: `file_path` (the display path used in reports), `file_size_bytes`,
`modified_at`, and either `location` (the storage path) or `file_bytes` (the file content).
All readers accept both forms.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakescope.functions.paths import file_extension, file_name, format_label
from lakescope.session import spread
from lakescope.sources.hadoop import HadoopFiles

File = dict[str, Any]

# A file's columns, each with its data type as both a Spark SQL string and Spark JSON.
COLUMNS_TYPE = "array<struct<column_name:string,column_type:string,type_json:string>>"

FILES_PER_TASK = 1_000
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 8 << 20

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)", re.S
)
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[pafs.FileSystem, str]] = {}


def file_format() -> Column:
    """Return the format inferred from the `file_path` extension, or null if it is not recognized."""
    return format_label(file_extension(file_name("file_path")))


def filter_by_format(files_df: DataFrame, *formats: str) -> DataFrame:
    """Return the files whose extension matches one of the given formats."""
    return files_df.where(file_format().isin(*formats))


def plan_file_splits(files_df: DataFrame, *, whole: bool = False) -> DataFrame:
    """Distribute a file set evenly across tasks as splits, adding `format`, `split_no` and `split_count`.

    Large files are split by `spark.sql.files.maxPartitionBytes`, except for JSON documents or when `whole` is set
    (for callers that only read headers or footers). If any JSON documents in storage exceed the split size,
    an `is_large_document` column is added to flag them.
    """
    files_df = files_df.withColumn("format", file_format())
    if "location" not in files_df.columns:
        return spread(files_df, "file_path").withColumns(
            {"split_count": lit(1), "split_no": lit(0)}
        )
    spark = files_df.sparkSession
    split_bytes = _max_split_bytes(spark)
    is_large_document = col("format").eqNullSafe("json") & (
        col("file_size_bytes") > split_bytes
    )
    num_files, total_bytes, num_large_documents = files_df.agg(
        count("*"), F.sum("file_size_bytes"), count_if(is_large_document)
    ).first()
    if num_large_documents:
        files_df = files_df.withColumn("is_large_document", is_large_document)
    num_tasks = math.ceil(
        num_files / FILES_PER_TASK + (0 if whole else (total_bytes or 0) / split_bytes)
    )
    num_splits = when(
        lit(not whole) & (col("format") != "json"), col("file_size_bytes") / split_bytes
    )
    return (
        files_df.withColumn(
            "split_count", greatest(ceil(num_splits), lit(1)).cast("int")
        )
        .withColumn("split_no", explode(expr("sequence(0, split_count - 1)")))
        .repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism),
            "file_path",
            "split_no",
        )
    )


def _max_split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def make_column_entry(name: str, kind: DataType) -> tuple[str, str, str]:
    """Build one element of a `COLUMNS_TYPE` array."""
    return name, kind.simpleString(), kind.json()


def map_splits(
    splits_df: DataFrame, read_fn: Callable[[File], Iterable[dict]], schema: str
) -> DataFrame:
    """Like `map_files`, but report a read failure as a final row with `scan_error` set.

    A large JSON document in storage must be chunked by a single task, so its blocks are then repartitioned by `block_at`.
    """

    def try_read_split(split: File) -> Iterator[dict]:
        try:
            yield from read_fn(split)
        except Exception as error:
            yield {"block_at": -1, "scan_error": error_text(error)}

    if "is_large_document" not in splits_df.columns:
        return map_files(splits_df, try_read_split, schema)
    is_large = col("is_large_document")
    repartitioned_df = map_files(
        splits_df.where(is_large), try_read_split, schema
    ).repartition("file_path", "block_at")
    return map_files(splits_df.where(~is_large), try_read_split, schema).union(
        repartitioned_df
    )


def map_files(
    files_df: DataFrame, read_fn: Callable[[File], Iterable[dict]], schema: str
) -> DataFrame:
    """Return the rows that `read_fn` yields for each file. Omitted columns are copied from the input row.

    List values may be passed as Arrow arrays to avoid converting their elements to Python objects.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    column_names = arrow_schema.names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                passthrough = {
                    name: file[name] for name in column_names if name in file
                }
                for row in read_fn(file):
                    buffer.append({**passthrough, **row})
                    # A single row may contain much of its file, so flush rows from large files immediately.
                    buffered_bytes += file.get("file_size_bytes") or 0
                    if (
                        len(buffer) >= _ROWS_PER_BATCH
                        or buffered_bytes >= _BYTES_PER_BATCH
                    ):
                        yield _to_record_batch(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return files_df.mapInArrow(read_partition, spark_schema)


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def to_singleton_array(value: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(value, pa.Array):
            return pa.ListArray.from_arrays([0, len(value)], value).cast(data_type)
        return pa.array([value], data_type)

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if any(isinstance(value, pa.Array) for value in values):
            return pa.concat_arrays(
                [to_singleton_array(value, field.type) for value in values]
            )
        return pa.array(values, field.type)

    return pa.record_batch(list(map(build_column, schema)), schema)


def map_file_batches(
    files_df: DataFrame, read_fn: Callable[[File], Iterable[list]], schema: str
) -> DataFrame:
    """Like `map_files`, but `read_fn` yields batches of rows, each as a list of Arrow columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for columns in read_fn(file):
                    buffer.append(
                        pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
                    )
                    buffered_bytes += buffer[-1].get_total_buffer_size()
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.concat_batches(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return files_df.mapInArrow(read_partition, spark_schema)


def qualify_location(spark: SparkSession, location: str) -> str:
    """Fully qualify a location against Spark's default file system, which is not known inside tasks."""
    if _LOCATION_PATTERN.fullmatch(location)["authority"]:
        return location.rstrip("/")
    hadoop_files = HadoopFiles(spark, location)
    return (
        hadoop_files.system.makeQualified(hadoop_files.path(location))
        .toString()
        .rstrip("/")
    )


def resolve_filesystem(location: str) -> tuple[pafs.FileSystem, str]:
    """Return the Arrow file system for a location and the path within it. The path is not URL-decoded."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return pafs.LocalFileSystem(), path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = pafs.FileSystem.from_uri(root_uri)
    fs, prefix = _connections[root_uri]
    return fs, prefix.rstrip("/") + path


def open_file(file: File) -> pa.NativeFile:
    """Open a file for reading, from either its packed bytes or its storage location."""
    if "file_bytes" in file:
        return pa.BufferReader(file["file_bytes"])
    fs, path = resolve_filesystem(file["location"])
    return fs.open_input_file(path)


def get_split_range(split: File, total: int) -> range:
    """Return the range of a file's `total` bytes, row groups or stripes assigned to this split."""
    split_no = split["split_no"]
    split_count = split["split_count"]
    return range(
        -(-total * split_no // split_count), -(-total * (split_no + 1) // split_count)
    )


def sanitize_utf8(text: str) -> str:
    """Replace lone surrogates, which cannot be encoded as UTF-8."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def error_text(error: Exception) -> str:
    return sanitize_utf8(f"{type(error).__name__}: {error}".strip())
