"""Build the file metadata table from scan records.

A file may be reported more than once in a scan; these rows are duplicates and are counted once.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    flatten,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from lakescope.functions import paths, schemas
from lakescope.functions.lists import null_if_empty
from lakescope.functions.numbers import format_size
from lakescope.functions.schemas import NAMES, NULL_COUNTS, TYPES
from lakescope.functions.times import format_iso_time
from lakescope.operators.joins import top_n_per_key

RECORD_KEY = ["scan_ts", "file_path"]

# Array and map columns of the metadata table, stored as JSON strings for tools that lack complex types.
JSON_COLUMNS = {
    "column_names": "array<string>",
    "column_types": "array<string>",
    "has_nulls_in_cols": "array<string>",
    "null_pct_per_col": "map<string,double>",
    "partition_columns": "array<string>",
    "sample_values": "array<string>",
}

# Optional scan columns that are passed through to the metadata table unchanged.
_PASSTHROUGH_COLUMNS = ("schema_json", "sample_values", "is_table")
# Metadata columns excluded from the catalog table summary.
_DETAIL_COLUMNS = (
    "scan_ts",
    "file_path",
    "is_supported",
    "partition_columns",
    *_PASSTHROUGH_COLUMNS,
)


def folder() -> Column:
    return paths.parent_folder("file_path").alias("folder")


def extension() -> Column:
    return paths.file_extension(paths.file_name("file_path")).alias("file_extension")


def path_hash(path: Column | str = "file_path") -> Column:
    """Hash the path for use as a cheap leading sort key, since paths share a common prefix."""
    return xxhash64(path).alias("path_hash")


def fingerprint(names: Column | str = NAMES) -> Column:
    """Return the schema fingerprint, or null if the file was not opened."""
    return schemas.schema_fingerprint(names).alias("schema_fingerprint")


def packed_names() -> Column:
    """Pack the record's column names into a single string column, `names`.

    Files far outnumber schemas, so reports group by this string first and process the names once per group.
    """
    return schemas.packed(NAMES).alias("names")


def packed_types() -> Column:
    return schemas.packed(TYPES).alias("types")


def read_status() -> Column:
    """Return the read status of a file, assuming its format is supported."""
    return (
        when(isnull(NAMES), "read_error")
        .when(isnotnull("scan_error"), "partial_error")
        .otherwise("success")
    )


def scan_status(file_extension: Column, status_if_supported: Column) -> Column:
    """Return the given status for supported extensions, otherwise `unsupported_format`."""
    return when(paths.is_supported(file_extension), status_if_supported).otherwise(
        "unsupported_format"
    )


def file_count_and_min_path(*, has_copies: bool = False) -> tuple[Column, Column]:
    """Return aggregate expressions for a group's file count and minimum path.

    Set `has_copies` if the group may contain duplicates: each distinct path, including null, is counted once.
    """
    file_count = (
        count_distinct("file_path") + F.max(isnull("file_path").cast("int"))
        if has_copies
        else count("*")
    )
    return file_count.alias("file_count"), F.min("file_path").alias("first_file")


def filter_readable_records(records: DataFrame) -> DataFrame:
    """Return the records of files whose schema could be read."""
    return records.filter(isnotnull(NAMES))


def deduplicate_scan_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per scan and file. Columns are projected first to reduce shuffle size."""
    return records.select(*RECORD_KEY, *columns).distinct()


def get_latest_records(
    records: DataFrame, *columns: Column | str, by_folder: bool = False
) -> DataFrame:
    """Return the given columns from the latest scan record of each file.

    Records are sorted before the shuffle. With `by_folder`, similar schemas stay adjacent and compress well.
    """
    projected_df = records.select(
        *RECORD_KEY, *columns, path_hash(folder() if by_folder else "file_path")
    )
    return top_n_per_key(
        projected_df, ["path_hash", "file_path"], [desc("scan_ts")]
    ).drop("path_hash", "_rank")


def describe_files(records: DataFrame, *, any_null: bool = False) -> DataFrame:
    """Build one metadata row per scan record with the file's location, schema, statistics and scan status.

    `has_nulls_in_cols` lists the columns whose null percentage is nonzero at two decimal places or, with
    `any_null`, all columns that contain a null.
    """
    was_read = col("scan_status").isin("success", "partial_error")
    partition_cols = when(
        col("file_path").contains("="),
        paths.partition_columns(paths.folder_segments("file_path")),
    )
    if "is_table" in records.columns:
        partition_cols = when(col("is_table"), col("partition_columns")).otherwise(
            partition_cols
        )
    return (
        records.select("*", extension())
        .withColumn("partition_columns", partition_cols)
        .withColumn("scan_status", scan_status(col("file_extension"), read_status()))
        .withColumn(
            "column_stats", when(was_read, schemas.filter_named_columns("column_stats"))
        )
        .withColumn("row_count", when(was_read, col("row_count")))
        .select(
            *_metadata_columns(any_null),
            *[name for name in records.columns if name in _PASSTHROUGH_COLUMNS],
        )
    )


@cache
def _metadata_columns(any_null: bool) -> tuple[Column | str, ...]:
    """Build the metadata column expressions. Cached because this takes longer than running a small micro-batch."""
    has_rows = col("row_count") > 0
    null_threshold = schemas.tolerated_nulls("row_count", any_null=any_null)
    cols_with_nulls = null_if_empty(
        schemas.columns_with_nulls(NAMES, NULL_COUNTS, null_threshold)
    )
    return (
        *RECORD_KEY,
        paths.file_name("file_path").alias("file_name"),
        folder(),
        "file_extension",
        "file_size_bytes",
        format_size("file_size_bytes").alias("file_size_friendly"),
        paths.is_supported(col("file_extension")).alias("is_supported"),
        when(
            isnotnull("column_stats"), paths.format_label(col("file_extension"))
        ).alias("format_read_as"),
        "row_count",
        array_size("column_stats").alias("column_count"),
        col(NAMES).alias("column_names"),
        schemas.format_typed_names(NAMES, TYPES).alias("column_types"),
        fingerprint(),
        when(has_rows, cols_with_nulls).alias("has_nulls_in_cols"),
        when(has_rows, _null_percentages()).alias("null_pct_per_col"),
        "partition_columns",
        "scan_status",
        "scan_error",
        concat(format_iso_time(col("scan_ts")), lit("+00:00")).alias("scan_timestamp"),
    )


def _null_percentages() -> Column:
    """Build a map of column name to null percentage for the columns that have a null count."""

    def build_entry(name: Column, null_count: Column) -> Column:
        null_pct = schemas.null_percentage(null_count, "row_count").cast("double")
        return when(null_count >= 0, struct(name.alias("column_name"), null_pct))

    return map_from_entries(
        schemas.deduplicate_by_name(
            array_compact(zip_with(NAMES, NULL_COUNTS, build_entry))
        )
    )


def with_lists_as_json(metadata: DataFrame) -> DataFrame:
    """Serialize array and map columns to JSON strings for storage. Empty collections become null."""
    json_cols = [name for name in JSON_COLUMNS if name in metadata.columns]
    return metadata.withColumns(
        {name: when(size(name) > 0, to_json(name)) for name in json_cols}
    )


def with_lists_parsed(stored_df: DataFrame) -> DataFrame:
    """Parse stored JSON columns back into arrays and maps. Files without columns get an empty `column_names`."""
    parsed = {
        name: from_json(name, dtype)
        for name, dtype in JSON_COLUMNS.items()
        if name in stored_df.columns
    }
    parsed["column_names"] = when(col("column_count") == 0, array()).otherwise(
        parsed["column_names"]
    )
    return stored_df.withColumns(parsed)


def summary(metadata: DataFrame) -> DataFrame:
    """Return the sixteen flat columns that summarize each file, for a catalog table or dashboard."""
    return with_lists_as_json(metadata.drop(*_DETAIL_COLUMNS))


def to_observations(records: DataFrame) -> DataFrame:
    """Convert each scan record to an observation with a `latest` struct and a single-element `seen_in` array."""
    latest = struct(
        "scan_ts", "file_size_bytes", "modified_at", "row_count", "scan_error"
    )
    return records.select(
        "file_path", latest.alias("latest"), array("scan_ts").alias("seen_in")
    )


def merge_observations(observations: DataFrame) -> DataFrame:
    """Merge observations into one row per file.

    Storing scan timestamps rather than a count makes the merge order-independent, idempotent and safe for late data.
    """
    seen_in = sort_array(array_distinct(flatten(collect_set("seen_in")))).alias(
        "seen_in"
    )
    return observations.groupBy("file_path").agg(
        F.max("latest").alias("latest"), seen_in
    )


def get_current_file_state(observations: DataFrame) -> DataFrame:
    """Return the last known state of every observed file; `is_missing` flags files absent from the latest scan."""
    latest_scan_ts = observations.agg(F.max("latest.scan_ts")).scalar()
    return observations.select(
        "file_path",
        array_min("seen_in").alias("first_seen"),
        col("latest.scan_ts").alias("last_seen"),
        size("seen_in").cast("bigint").alias("times_seen"),
        "latest.file_size_bytes",
        "latest.modified_at",
        "latest.row_count",
        "latest.scan_error",
        (col("latest.scan_ts") < latest_scan_ts).alias("is_missing"),
    )
