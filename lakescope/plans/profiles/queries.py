"""Profile the stock ledger and other tables, and find their candidate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakescope.functions.times import moment
from lakescope.jobs.growing_profile import IncrementalProfile
from lakescope.operators import keys, profile
from lakescope.session import new_folder
from lakescope.sources.tables import read_table

SOURCE_SYSTEM_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)
LARGE_TABLES = (
    "stock_ledger",
    "sku_history",
    "sku_snapshots",
    "execution_log",
    "notebook_exits",
)
SAMPLE_ROW_CAP = 500


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_ledger")


def _profile_input_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    profiler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return profile.profile_tables(
        spark, table_names, lambda name: profiler(read_table(spark, data_dir, name))
    )


def table_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's null counts, exact distinct counts and candidate keys."""
    return profile.exact_profile(_read_ledger(spark, data_dir))


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all large tables cheaply, using exact null counts and approximate distinct counts."""
    return _profile_input_tables(
        spark, data_dir, LARGE_TABLES, profile.approximate_profile
    )


def capped_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile two samples of the ledger, capped at 500 and one million rows."""
    ledger = _read_ledger(spark, data_dir)
    small_profile, default_profile = (
        profile.profile_sample(ledger, cap).withColumn(
            "row_cap", lit(cap).cast("bigint")
        )
        for cap in (SAMPLE_ROW_CAP, profile.DEFAULT_ROW_CAP)
    )
    return small_profile.unionByName(default_profile).select(
        "row_cap",
        "column_name",
        "row_count",
        "is_sampled",
        "null_count",
        "distinct_count",
        "likely_pk_candidate",
    )


def primary_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source system column qualifies as a primary key and, if not, why."""
    return _profile_input_tables(
        spark, data_dir, SOURCE_SYSTEM_TABLES, keys.key_verdicts
    )


def composite_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal unique keys of up to three columns in the ledger and the product history."""
    return _profile_input_tables(
        spark, data_dir, ["stock_ledger", "sku_history"], keys.minimal_keys
    )


def watermark_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows an incremental load would miss with each candidate watermark column."""
    return keys.find_watermark_misses(
        _read_ledger(spark, data_dir),
        "loaded_at",
        ["ledger_date", "event_ts", "loaded_at"],
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values that make up at least 1% of a ledger column, to detect skew and placeholders."""
    return profile.find_frequent_values(_read_ledger(spark, data_dir))


def daily_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ledger column's daily null percentage with the preceding week to detect a broken feed."""
    return profile.detect_null_drift(_read_ledger(spark, data_dir), "ledger_date")


def incremental_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger incrementally: backfill past months, then add the latest month to the stored state."""
    ledger = _read_ledger(spark, data_dir)
    state = IncrementalProfile(spark, new_folder(spark, "ledger-profile"), "loaded_at")
    if latest_month := ledger.agg(F.max(profile.month_of(col("loaded_at")))).first()[0]:
        is_past_month = col("loaded_at") < moment(latest_month.isoformat())
        state.add_months(ledger.filter(is_past_month))
        ledger = ledger.filter(~is_past_month)
    return state.add_months(ledger).read()
