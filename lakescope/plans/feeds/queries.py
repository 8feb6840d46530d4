"""Discover the feed's tables in `lake_files` and maintain the table registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from lakescope.jobs.discover import discover_feed, discover_tables, refresh_registry
from lakescope.jobs.registry_load import Targets
from lakescope.operators.discovery import Discovery, build_discovery_report
from lakescope.operators.profile import format_profile
from lakescope.operators.registry import get_latest_settings, validate_settings
from lakescope.session import new_folder
from lakescope.sources.feeds import select_packed_feed
from lakescope.sources.packed import unpack_files
from lakescope.sources.tables import read_table

FEED_BASE = "Files/feeds/parquet"
SOURCE_SYSTEM = "market_feed"


def _feed(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return select_packed_feed(
        read_table(spark, data_dir, "lake_files"), FEED_BASE, table
    )


def _unpack_feed(spark: SparkSession, data_dir: str, lake_table: str) -> str:
    return unpack_files(
        read_table(spark, data_dir, lake_table), new_folder(spark, "lake"), FEED_BASE
    )


def table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the feed into folders, compute each table's size and profile, and write the registry template."""
    base_path = _unpack_feed(spark, data_dir, "lake_files")
    result = discover_tables(
        spark,
        base_path,
        SOURCE_SYSTEM,
        new_folder(spark, "discovery"),
        shown_as=FEED_BASE,
    )
    return build_discovery_report(result.tables, result.profile).drop("partition_type")


def partitioned_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the tables in the later feed snapshot, profiling both data and `key=value` partition columns."""
    base_path = _unpack_feed(spark, data_dir, "lake_files_later")
    output_dir = new_folder(spark, "discovery")
    result = discover_tables(
        spark,
        base_path,
        SOURCE_SYSTEM,
        output_dir,
        partitioned=True,
        shown_as=FEED_BASE,
    )
    report = build_discovery_report(result.tables, result.profile).drop(
        "total_bytes", "null_pct"
    )
    return report.withColumn("column_name", lower("column_name"))


def registry_driven_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feed snapshots in order using the registry settings, and return each enabled table's outcomes."""
    targets = Targets(spark, new_folder(spark, "targets"))
    registry = read_table(spark, data_dir, "registry_settings")
    for lake_table in ("lake_files", "lake_files_later"):
        targets.load(registry, _unpack_feed(spark, data_dir, lake_table))
    return targets.outcomes().drop("error")


def registry_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a registry entry with defaults and a merged schema for each table with compatible file schemas."""
    output_dir = new_folder(spark, "registry")
    result = discover_feed(
        _feed(spark, data_dir), FEED_BASE, SOURCE_SYSTEM, output_dir, profile=False
    )
    fields = {
        "field_names": col("inferred_schema.name"),
        "field_types": col("inferred_schema.type"),
    }
    return result.registry.withColumns(fields).drop("inferred_schema")


def target_table_report(
    spark: SparkSession, data_dir: str, table: str = "depot_balances"
) -> DataFrame:
    """Return one table's exact profile in a human-readable format, without opening other tables' files."""
    _, profile = Discovery(_feed(spark, data_dir, table)).profile(exact=True)
    return format_profile(profile).select(
        "position",
        "column_name",
        "column_type",
        "row_count_text",
        "null_pct_text",
        "distinct_text",
        "pk_flag",
    )


def schema_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and columns that prevent tables from being read with a merged schema."""
    return Discovery(_feed(spark, data_dir)).merge_conflicts()


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the registry: add newly discovered tables, flag missing ones and preserve manual settings."""
    settings = read_table(spark, data_dir, "registry_settings")
    return refresh_registry(
        _feed(spark, data_dir), settings, new_folder(spark, "registry")
    )


def registry_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually configured primary keys against each table's data."""
    settings = get_latest_settings(read_table(spark, data_dir, "registry_settings"))
    return Discovery(_feed(spark, data_dir)).check_keys(settings)


def registry_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the key, watermark, partition and clustering columns in the registry that would break a load."""
    return validate_settings(
        Discovery(_feed(spark, data_dir)).tables,
        read_table(spark, data_dir, "registry_settings"),
    )
