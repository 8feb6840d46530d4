"""Log the exits in `notebook_exits`, and report on the runs in `execution_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lakescope.jobs.run_log import RunLog
from lakescope.operators import exits, run_health
from lakescope.operators.profile import profile_nulls
from lakescope.operators.scd2 import PRODUCTS, find_conflicting_keys
from lakescope.session import new_folder
from lakescope.sources.stored import store
from lakescope.sources.tables import read_table

LOGGED_AT = "2025-09-01"
NIGHTLY_RUN = "nightly-1"


def _read_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notebook_exits")


def _read_execution_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "execution_log")


def _raise_on_conflicting_keys(source: DataFrame) -> None:
    if conflict_count := find_conflicting_keys(source, PRODUCTS).count():
        raise ValueError(f"conflicting keys: {conflict_count}")


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each pending notebook exit exactly once and return the updated run log."""
    log = RunLog(spark, new_folder(spark, "run-log")).create_if_absent(
        _read_execution_log(spark, data_dir)
    )
    return log.append(_read_exits(spark, data_dir), LOGGED_AT).read()


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a chat alert card for each failed notebook exit and return the outbox."""
    return (
        RunLog(spark, new_folder(spark, "run-log"))
        .queue_alerts(_read_exits(spark, data_dir))
        .outbox.read()
    )


def logged_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log three nightly jobs: profile the ledger, validate the source and publish current products."""
    output_dir = new_folder(spark, "nightly")
    jobs = {
        "nb_profile_ledger": lambda: store(
            profile_nulls(read_table(spark, data_dir, "stock_ledger")),
            f"{output_dir}/ledger_nulls",
        ),
        "nb_check_source": lambda: _raise_on_conflicting_keys(
            read_table(spark, data_dir, "sku_source")
        ),
        "nb_publish_current": lambda: store(
            read_table(spark, data_dir, "sku_history").filter("is_current"),
            f"{output_dir}/current_products",
        ),
    }
    log = RunLog(spark, f"{output_dir}/run_log")
    for name, job in jobs.items():
        log.attempt(NIGHTLY_RUN, name, job)
    alerted = (
        col("exit_id").isin(log.outbox.read().select("exit_id"))
        if log.outbox.exists
        else lit(False)
    )
    return log.entries.read().select(
        "log_id",
        "pipeline_run_id",
        "notebook_name",
        "status",
        "error_message",
        coalesce(alerted, lit(False)).alias("alerted"),
        "start_time",
        "end_time",
        "duration_sec",
    )


def exit_payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for exit payloads that are missing, malformed, incomplete or inconsistent with the scheduler."""
    return exits.validate_payloads(
        _read_exits(spark, data_dir).drop("activity_error").distinct()
    )


def exit_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged runs as exit payloads and export them, one per line, for another log to ingest."""
    payloads = exits.to_exit_payloads(_read_execution_log(spark, data_dir))
    payloads.select("payload").write.text(new_folder(spark, "exit-payloads"))
    return payloads


def notebook_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures and durations by notebook and day."""
    return run_health.compute_daily_health(_read_execution_log(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scheduled run as succeeded, recovered or failed, and identify its first failure."""
    return run_health.outcomes(_read_execution_log(spark, data_dir))


def notebook_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notebook's latest run, last success and failures since that success."""
    return run_health.get_latest_status(_read_execution_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each notebook's streaks of consecutive failures and their time to recovery."""
    return run_health.find_failure_streaks(_read_execution_log(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by error message, with IDs and numbers masked."""
    return run_health.count_failures_by_signature(_read_execution_log(spark, data_dir))


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent notebook runs per day."""
    return run_health.compute_daily_peak_concurrency(
        _read_execution_log(spark, data_dir)
    )


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that took more than three times their notebook's recent median duration."""
    return run_health.find_duration_outliers(_read_execution_log(spark, data_dir))


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each notebook's typical and worst-case durations, for use in setting timeouts."""
    return run_health.compute_duration_distribution(
        _read_execution_log(spark, data_dir)
    )
