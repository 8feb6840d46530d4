"""Load, query and repair the SCD Type 2 product history seeded from `sku_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescope.jobs.history import HistoryTable
from lakescope.jobs.logged_loads import load_and_reconcile
from lakescope.operators import history, scd2
from lakescope.operators.as_of import with_valid_version
from lakescope.operators.scd2 import PRODUCTS
from lakescope.session import new_folder
from lakescope.sources.tables import read_table

LOAD_TIME = "2025-07-01"
RESTORE_POINT = "2025-04-01"
QUARTER_STARTS = ("2024-10-01", "2025-01-01", "2025-04-01", "2025-07-01")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_history")


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_source")


def _create_history_table(spark: SparkSession, data_dir: str) -> HistoryTable:
    return HistoryTable(
        spark,
        new_folder(spark, "sku-history"),
        PRODUCTS,
        seed=_read_history(spark, data_dir),
    )


def scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a basic load that expires rows whose quantity changed and inserts new versions."""
    return (
        _create_history_table(spark, data_dir)
        .create_if_absent()
        .load(_read_source(spark, data_dir), LOAD_TIME)
        .read()
    )


def scd2_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the basic load's action for each key without writing anything."""
    return scd2.preview_basic_load(
        _read_history(spark, data_dir).filter("is_current"),
        _read_source(spark, data_dir),
        PRODUCTS,
    )


def scd2_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a null-safe load that quarantines conflicts and leaves one current row per key."""
    table = _create_history_table(spark, data_dir)
    table.load_validated(_read_source(spark, data_dir), LOAD_TIME)
    return table.read()


def scd2_load_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a full load that also expires products missing from the source."""
    return _create_history_table(spark, data_dir).load_full(
        _read_source(spark, data_dir), LOAD_TIME
    )


def scd2_replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after replaying the backlog in `sku_snapshots`."""
    return (
        _create_history_table(spark, data_dir)
        .replay(read_table(spark, data_dir, "sku_snapshots"))
        .read()
    )


def history_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log each weekly load, then reconcile its history changes with the run log using SQL."""
    snapshots, log = (
        read_table(spark, data_dir, name) for name in ("sku_snapshots", "execution_log")
    )
    return load_and_reconcile(
        snapshots,
        _read_history(spark, data_dir),
        log,
        new_folder(spark, "weekly-loads"),
    )


def scd2_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rolled back to the restore point."""
    return (
        _create_history_table(spark, data_dir)
        .create_if_absent()
        .roll_back(RESTORE_POINT)
        .read()
    )


def scd2_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with unique, consecutive surrogate keys alongside the original ones."""
    return _create_history_table(spark, data_dir).rekey()


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history so that each key has one consistent timeline."""
    return _create_history_table(spark, data_dir).repair().read()


def scd2_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every product."""
    return history.get_current_versions(_read_history(spark, data_dir), PRODUCTS)


def scd2_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product versions as of the start of each quarter."""
    return history.get_versions_as_of(
        _read_history(spark, data_dir), PRODUCTS, QUARTER_STARTS
    )


def ledger_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock movement to the pack size valid at its event time, and convert packs to EAN units."""
    ledger = read_table(spark, data_dir, "stock_ledger").select(
        "ledger_id", *PRODUCTS.keys, "event_ts", "quantity"
    )
    return with_valid_version(
        ledger, _read_history(spark, data_dir), PRODUCTS, "event_ts"
    ).select(
        "ledger_id",
        "match_status",
        "version.surrogate_key",
        "version.valid_from",
        "version.ean_qty_per_sku",
        (col("quantity").cast("bigint") * col("version.ean_qty_per_sku")).alias(
            "ean_units"
        ),
    )


def scd2_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose history has overlaps, gaps, incorrect flags, nulls or multiple current rows."""
    return history.find_scd2_violations(_read_history(spark, data_dir), PRODUCTS)


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pack size change and flag those that revert to an earlier value."""
    changes = history.get_value_changes(
        _read_history(spark, data_dir), PRODUCTS, "ean_qty_per_sku"
    )
    return changes.withColumnsRenamed({"old_value": "old_qty", "new_value": "new_qty"})


def linked_sku_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variant groups of SKUs linked by a shared EAN or ASIN, directly or transitively."""
    return history.find_linked_groups(
        _read_history(spark, data_dir), "sku", ["ean", "asin"]
    )
