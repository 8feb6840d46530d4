"""File and table reports computed from a store's directory listing, without reading any files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    split,
    struct,
    when,
    zeroifnull,
)

from lakescope.functions import paths
from lakescope.functions.numbers import format_size, bytes_to_megabytes, quantiles
from lakescope.operators.joins import lookup


def extract_path_attributes(entries: DataFrame) -> DataFrame:
    """Return the folder, extension, format and human-readable size of each file."""
    extension = paths.file_extension("entry_name")
    return entries.filter("is_file").select(
        "entry_id",
        paths.parent_folder("entry_path").alias("folder"),
        extension.alias("file_extension"),
        paths.is_supported(extension).alias("is_supported"),
        paths.format_label(extension).alias("format_label"),
        format_size("size_bytes").alias("file_size_friendly"),
    )


def compute_table_sizes(entries: DataFrame, base_path: str) -> DataFrame:
    """Return the count and total size of Parquet entries (non-recursive) per folder directly under `base_path`."""
    base_ids = entries.filter(col("entry_path") == base_path).select(
        col("entry_id").alias("parent_id")
    )
    parquet_stats = (
        entries.filter(col("entry_name").endswith(".parquet"))
        .groupBy(col("parent_id").alias("entry_id"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    is_listed = col("list_error").isNull()
    return (
        lookup(entries.filter("is_dir"), base_ids, ["parent_id"], "left_semi")
        .join(parquet_stats, "entry_id", "left")
        .select(
            "entry_id",
            paths.strip_trailing_slashes("entry_name").alias("table_name"),
            when(is_listed, "ok").otherwise("error").alias("status"),
            when(is_listed, zeroifnull("files")).alias("parquet_files"),
            when(is_listed, zeroifnull("bytes")).alias("total_bytes"),
        )
        .withColumn("total_mb", bytes_to_megabytes("total_bytes"))
    )


def detect_partition_layouts(entries: DataFrame) -> DataFrame:
    """Return one row per partitioned table and partition layout; `is_mixed` flags tables with multiple layouts."""
    partitions = (
        entries.filter(col("is_file") & col("entry_path").contains("="))
        .groupBy(paths.parent_folder("entry_path").alias("folder"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .withColumn("segments", split("folder", "/"))
        .withColumn("partition", array_join(paths.partition_segments("segments"), "/"))
    )
    layout_stats = partitions.groupBy(
        paths.table_root("segments").alias("table_path"),
        array_join(paths.partition_columns("segments"), "/").alias("partition_columns"),
    ).agg(
        count_distinct(nullif("partition", lit(""))).alias("partition_count"),
        F.sum("files").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
    )
    is_mixed = count("*").over(Window.partitionBy("table_path")) > 1
    return layout_stats.filter(col("partition_count") > 0).withColumn(
        "is_mixed", is_mixed
    )


def plan_rescan_actions(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Determine each path's rescan action by comparing the current listing with its latest scan record."""
    listed_files = entries.filter("is_file").select(
        col("entry_path").alias("file_path"),
        struct("entry_id", "size_bytes", "modified_at").alias("now"),
    )
    failed = col("scan_error").isNotNull().alias("failed")
    scanned_files = records.select(
        "file_path",
        struct("scan_ts", "file_size_bytes", "modified_at", failed).alias("last"),
    )
    current, previous = col("now"), col("last")
    is_unchanged = (current.size_bytes == previous.file_size_bytes) & (
        current.modified_at == previous.modified_at
    )
    action = (
        when(previous.isNull(), "new")
        .when(current.isNull(), "gone")
        .when(is_unchanged & previous.failed, "retry")
        .when(is_unchanged, "keep")
        .otherwise("changed")
    )
    return (
        listed_files.unionByName(scanned_files, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(F.max("now").alias("now"), F.max("last").alias("last"))
        .select(
            "file_path",
            action.alias("action"),
            previous.scan_ts.alias("last_scan_ts"),
            when(action.isin("gone", "keep"), 0)
            .otherwise(current.size_bytes)
            .alias("bytes_to_read"),
        )
    )


def compute_size_distribution(entries: DataFrame) -> DataFrame:
    """Return the count, total, min, max and approximate quantiles of file sizes per extension."""
    return (
        entries.filter("is_file")
        .groupBy(paths.file_extension("entry_name").alias("file_extension"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("size_bytes").alias("min_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            *quantiles("size_bytes", p50_bytes=0.5, p90_bytes=0.9, p99_bytes=0.99),
        )
    )
