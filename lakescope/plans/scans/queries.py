"""Report on the scans in `scan_records`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakescope.operators import drift
from lakescope.operators.metadata import describe_files
from lakescope.session import new_folder, materialize
from lakescope.sources.stored import store
from lakescope.sources.tables import read_table


def _read_scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_records")


def schema_mismatch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that contain more than one schema."""
    return drift.find_mixed_schema_folders(_read_scan_records(spark, data_dir))


def schema_group_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose type differs across files with the same column names."""
    return drift.find_type_conflicts(_read_scan_records(spark, data_dir))


def folder_schema_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that deviate from their folder's most common schema."""
    return drift.find_outlier_files(_read_scan_records(spark, data_dir))


def folder_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive files in each folder, and whether they only add columns."""
    return drift.diff_consecutive_schemas(_read_scan_records(spark, data_dir))


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files added, removed or changed between consecutive scans."""
    return drift.detect_file_changes(_read_scan_records(spark, data_dir))


def file_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each file's schema fingerprint."""
    return store(
        drift.build_fingerprint_history(_read_scan_records(spark, data_dir)),
        new_folder(spark, "schema-history"),
    )


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schemas that differ by a few columns into families, each likely one table's schema evolution."""
    return drift.cluster_schema_families(_read_scan_records(spark, data_dir))
