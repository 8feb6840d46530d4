"""Input tables for the built-in jobs, each stored by name as Parquet in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope.functions.schemas import COLUMN_STATS_TYPE

_PACKED_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
_PRODUCT_SCHEMA = "sku string, ean string, asin string, ean_qty_per_sku int"

# Explicit schemas that the jobs depend on. For any other table, the schema is inferred from its files.
SCHEMAS = {
    "lake_files": _PACKED_FILES_SCHEMA,
    "lake_files_later": _PACKED_FILES_SCHEMA,
    "registry_settings": (
        "entry_no bigint, table_name string, primary_keys array<string>, watermark_column string, "
        "load_type string, partition_columns array<string>, z_order_columns array<string>, "
        "enabled boolean, priority int, owner string, sla_minutes int"
    ),
    "archive_entries": (
        "entry_id bigint, parent_id bigint, entry_name string, entry_path string, size_bytes bigint, "
        "is_dir boolean, is_file boolean, modified_at timestamp_ntz, list_error string"
    ),
    "scan_records": (
        "file_path string, scan_ts timestamp_ntz, file_size_bytes bigint, modified_at timestamp_ntz, "
        f"row_count bigint, column_stats {COLUMN_STATS_TYPE}, scan_error string"
    ),
    "sku_history": (
        f"surrogate_key bigint, {_PRODUCT_SCHEMA}, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    ),
    "sku_source": _PRODUCT_SCHEMA,
    "sku_snapshots": f"snapshot_ts timestamp_ntz, {_PRODUCT_SCHEMA}, arrived_at timestamp_ntz",
    "notebook_exits": (
        "exit_id bigint, pipeline_run_id string, notebook_name string, status string, "
        "exit_payload string, activity_error string, reported_at timestamp_ntz"
    ),
    "execution_log": (
        "log_id bigint, pipeline_run_id string, notebook_name string, status string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, duration_sec int, error_message string, "
        "logged_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name, applying its schema from `SCHEMAS` if one is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
