"""Directory traversal and storage usage queries on the `archive_entries` listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope.operators import inventory
from lakescope.operators.hierarchy import DirectoryWalk, compute_subtree_sizes
from lakescope.session import new_folder
from lakescope.sources.stored import store
from lakescope.sources.tables import read_table

TABLES_BASE = "Archive/tables"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_entries")


def list_files_recursive(
    spark: SparkSession, data_dir: str, recursive: bool = True
) -> DataFrame:
    """List all files reachable from the root folders and write a report of folders that could not be listed."""
    walk = DirectoryWalk(_entries(spark, data_dir), recursive)
    store(walk.failures(), new_folder(spark, "unlisted-folders"))
    return walk.files()


def file_path_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's folder, extension, format support and human-readable size."""
    return inventory.extract_path_attributes(_entries(spark, data_dir))


def table_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and size of the Parquet files in each table folder."""
    return inventory.compute_table_sizes(_entries(spark, data_dir), TABLES_BASE)


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes under each folder, including subfolders."""
    return compute_subtree_sizes(_entries(spark, data_dir))


def partition_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partitioned tables and their partition columns, flagging those with mixed layouts."""
    return inventory.detect_partition_layouts(_entries(spark, data_dir))


def rescan_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the new, changed and previously failed files that the next scan must read."""
    return inventory.plan_rescan_actions(
        _entries(spark, data_dir), read_table(spark, data_dir, "scan_records")
    )


def file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file size distribution per extension to help detect small-file problems."""
    return inventory.compute_size_distribution(_entries(spark, data_dir))
