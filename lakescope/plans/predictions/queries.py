"""Train on data before June 2025 and score the rest, cluster errors, and match renamed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakescope.models.error_causes import cluster_errors
from lakescope.models.renames import match_renamed_columns
from lakescope.models.row_counts import predict_row_counts
from lakescope.models.runs import predict_durations, predict_failures
from lakescope.sources.tables import read_table

TRAIN_BEFORE = "2025-06-01"


def row_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict row counts for recent files from size, format and schema, so that a scan can skip counting."""
    return predict_row_counts(read_table(spark, data_dir, "scan_records"), TRAIN_BEFORE)


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected duration of each recent run."""
    return predict_durations(read_table(spark, data_dir, "execution_log"), TRAIN_BEFORE)


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent run's failure risk using only information available at its start time."""
    return predict_failures(read_table(spark, data_dir, "execution_log"), TRAIN_BEFORE)


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the error messages from the run log and pending notebook exits by cause."""
    return cluster_errors(
        read_table(spark, data_dir, "execution_log"),
        read_table(spark, data_dir, "notebook_exits"),
    )


def column_rename_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify dropped columns that were probably renamed."""
    return match_renamed_columns(read_table(spark, data_dir, "scan_records"))
