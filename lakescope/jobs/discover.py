"""Discover the tables in a Parquet feed and maintain its table registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakescope.operators.discovery import Discovery
from lakescope.operators.registry import refresh_entries, build_template_entries
from lakescope.session import run_concurrently, temporary_pins
from lakescope.sources.exports import write_json_array
from lakescope.sources.feeds import list_feed_files
from lakescope.sources.stored import store

REGISTRY_FILE = "table_registry.json"


@dataclass(frozen=True)
class FeedDiscovery:
    """The stored results of a discovery run."""

    tables: DataFrame
    """One row per table with its size and merged schema, or the `error` that excludes it from the registry."""
    profile: DataFrame | None
    """One row per column of each valid table, or None if profiling was skipped."""
    registry: DataFrame


def discover_tables(
    spark: SparkSession,
    base_path: str,
    source_system: str,
    output_path: str,
    *,
    table: str | None = None,
    profile: bool = True,
    exact: bool = False,
    partitioned: bool = False,
    shown_as: str | None = None,
) -> FeedDiscovery:
    """Discover the table directories under `base_path`, or only `table`. Failures are isolated per table.

    With `partitioned`, `key=value` directories are traversed and become partition columns. `shown_as` replaces
    the `base_path` prefix in reported paths.
    """
    with temporary_pins(spark):
        feed_df = list_feed_files(
            spark, base_path, table, shown_as, partitioned=partitioned
        )
        return discover_feed(
            feed_df,
            shown_as or base_path,
            source_system,
            output_path,
            profile=profile,
            exact=exact,
        )


def discover_feed(
    feed_df: DataFrame,
    base_path: str,
    source_system: str,
    output_path: str,
    *,
    profile: bool = True,
    exact: bool = False,
) -> FeedDiscovery:
    """Store a feed's tables and profile under `output`, and write `table_registry.json` there."""
    with temporary_pins(feed_df.sparkSession):
        discovery = Discovery(feed_df)
        tables_df, profile_df = (
            discovery.profile(exact=exact) if profile else (discovery.tables, None)
        )

        def publish_tables() -> DataFrame:
            stored_df = store(tables_df, f"{output_path}/tables")
            write_json_array(
                build_template_entries(stored_df, base_path, source_system),
                f"{output_path}/{REGISTRY_FILE}",
                ["table_name"],
            )
            return stored_df

        stored_tables_df, stored_profile_df = run_concurrently(
            feed_df.sparkSession,
            publish_tables,
            lambda: store(profile_df, f"{output_path}/profile") if profile else None,
        )
    return FeedDiscovery(
        stored_tables_df,
        stored_profile_df,
        build_template_entries(stored_tables_df, base_path, source_system),
    )


def refresh_registry(
    feed_df: DataFrame, settings_df: DataFrame, location: str
) -> DataFrame:
    """Merge the feed's tables with user-provided settings, write the result as JSON at `location`, and return it."""
    return store(refresh_entries(feed_df, settings_df), location, "json")
