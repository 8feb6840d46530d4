"""Health metrics for notebooks and pipeline runs, computed from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from lakescope.functions.evaluation import where_computed
from lakescope.functions.numbers import percent, quantiles
from lakescope.functions.times import seconds_between
from lakescope.operators.exits import FAILED, SUCCESS
from lakescope.operators.joins import lookup
from lakescope.operators.ordered import OrderedGroups, lag_value, running_sum, trailing

RUN_ORDER = ["start_time", "log_id"]

# (pattern, replacement) pairs applied in order to turn a lowercased error message into its signature.
_SIGNATURE_REPLACEMENTS = (
    (r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", "<id>"),
    (r"[0-9]+", "#"),
    (r"[ \t]+", " "),
)


def failed() -> Column:
    return col("status") == FAILED


def succeeded() -> Column:
    return col("status") == SUCCESS


def filter_completed_runs(log: DataFrame) -> DataFrame:
    """Return runs that have a start time and either succeeded or failed."""
    return log.filter((failed() | succeeded()) & col("start_time").isNotNull())


def filter_timed_successes(log: DataFrame) -> DataFrame:
    """Return successful runs with a non-negative duration."""
    return log.filter(succeeded() & (col("duration_sec") >= 0))


def compute_daily_health(log: DataFrame) -> DataFrame:
    """Aggregate run counts, failures and durations per notebook and day."""
    duration = when(col("duration_sec") >= 0, col("duration_sec"))
    return log.groupBy(
        "notebook_name",
        coalesce("start_time", "logged_at").cast("date").alias("run_date"),
    ).agg(
        F.count("*").alias("runs"),
        count_if(succeeded()).alias("succeeded"),
        count_if(failed()).alias("failed"),
        percent(count_if(failed()), F.count("*")).alias("failure_pct"),
        F.sum(duration).alias("total_sec"),
        avg(duration).alias("avg_sec"),
        F.max(duration).alias("max_sec"),
    )


def outcomes(log: DataFrame) -> DataFrame:
    """Deduplicate logged attempts and classify each pipeline run as succeeded, recovered after retries or failed."""
    attempts = (
        log.filter((failed() | succeeded()) & (col("pipeline_run_id") != ""))
        .groupBy("pipeline_run_id", "notebook_name", "status", "start_time", "end_time")
        .agg(F.min("log_id").alias("log_id"))
    )
    notebook_stats = attempts.groupBy("pipeline_run_id", "notebook_name").agg(
        F.count("*").alias("tries"),
        count_if(failed()).alias("failures"),
        max_by(failed(), struct(*RUN_ORDER)).alias("ended_failing"),
        F.min(when(failed(), struct(*RUN_ORDER))).alias("first_failure"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    outcome = when(bool_or("ended_failing"), "failed").when(
        F.sum("failures") > 0, "recovered"
    )
    return notebook_stats.groupBy("pipeline_run_id").agg(
        F.count("*").alias("notebooks"),
        F.sum("tries").alias("attempts"),
        F.sum("failures").alias("failed_attempts"),
        outcome.otherwise("succeeded").alias("outcome"),
        min_by("notebook_name", "first_failure").alias("first_failed_notebook"),
        F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"),
    )


def get_latest_status(log: DataFrame) -> DataFrame:
    """Return each notebook's latest run, latest success and number of failures since that success."""
    sort_key = struct(*RUN_ORDER)
    last_successes = (
        log.filter(succeeded())
        .groupBy("notebook_name")
        .agg(F.max(sort_key).alias("last_success"))
    )
    is_after_last_success = coalesce(sort_key > col("last_success"), lit(True))
    last_run = F.max(struct(*RUN_ORDER, "status", "error_message"))
    return (
        lookup(log, last_successes, ["notebook_name"])
        .groupBy("notebook_name")
        .agg(
            last_run.log_id.alias("last_log_id"),
            last_run.status.alias("last_status"),
            last_run.start_time.alias("last_start"),
            last_run.error_message.alias("last_error"),
            F.max("last_success.start_time").alias("last_success_at"),
            count_if(failed() & is_after_last_success).alias("failures_since_success"),
        )
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Find each notebook's streaks of consecutive failures and the recovery time of each, if any."""
    runs = filter_completed_runs(log).select("notebook_name", *RUN_ORDER, "status")
    success_flag = succeeded().cast("int")
    annotated_runs = OrderedGroups(runs, ["notebook_name"], RUN_ORDER).annotate(
        runs, successes=running_sum(success_flag), follows_failure=lag_value(failed())
    )
    first_failure = F.min(struct(*RUN_ORDER))
    recovered_at = F.max(when(succeeded(), col("start_time")))
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    return (
        annotated_runs.filter(failed() | col("follows_failure"))
        .groupBy("notebook_name", (col("successes") - success_flag).alias("streak"))
        .agg(
            first_failure.log_id.alias("first_log_id"),
            first_failure.start_time.alias("first_failed_at"),
            F.max(when(failed(), col("start_time"))).alias("last_failed_at"),
            count_if(failed()).alias("failures"),
            recovered_at.alias("recovered_at"),
        )
        .select(
            "first_log_id",
            "notebook_name",
            "first_failed_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
        .withColumn(
            "recovery_sec", seconds_between(col("first_failed_at"), col("recovered_at"))
        )
    )


def normalize_message(message: Column) -> Column:
    """Lowercase a message, mask UUIDs and numbers, and collapse spaces and tabs."""
    text = F.lower(message)
    for pattern, replacement in _SIGNATURE_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def count_failures_by_signature(log: DataFrame) -> DataFrame:
    """Count failures by signature, which is the first line of the error message after `normalize_message`."""
    first_line = regexp_extract(coalesce("error_message", lit("")), r"\A[^\r\n]*", 0)
    return (
        log.filter(failed())
        .groupBy(normalize_message(first_line).alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            count_distinct("notebook_name").alias("notebooks"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.min("log_id").alias("example_log_id"),
        )
    )


def compute_daily_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs per day, measured at run start times.

    Uses a sweep line over all start and end events, with ends ordered before starts at the same timestamp.
    """
    events = log.filter(col("end_time") > col("start_time")).select(
        "log_id", posexplode(array("end_time", "start_time")).alias("is_start", "at")
    )
    return (
        OrderedGroups(events, [], ["at", "is_start", "log_id"])
        .annotate(events, running=running_sum(col("is_start") * 2 - 1))
        .filter(col("is_start") == 1)
        .groupBy(col("at").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("runs_started"),
            F.max("running").alias("peak_running"),
            F.min(struct(-col("running"), "at"))["at"].alias("peak_at"),
        )
    )


def find_duration_outliers(
    log: DataFrame, lookback: int = 20, min_runs: int = 5, factor: float = 3
) -> DataFrame:
    """Find successful runs that took over `factor` times the median of the notebook's prior `lookback` successes."""
    runs = filter_timed_successes(filter_completed_runs(log)).select(
        "log_id", "notebook_name", "start_time", "duration_sec"
    )
    count = size("recent")
    lower, upper = (
        get("recent", shiftright(n, 1)).cast("double") for n in (count - 1, count)
    )
    is_slow = (col("baseline_runs") >= min_runs) & (
        col("duration_sec") > factor * col("median_sec")
    )
    return (
        OrderedGroups(runs, ["notebook_name"], RUN_ORDER)
        .annotate(runs, recent=trailing("duration_sec", lookback))
        .withColumn("recent", sort_array("recent"))
        .select(
            *runs.columns,
            count.alias("baseline_runs"),
            ((lower + upper) / 2).alias("median_sec"),
        )
        .transform(where_computed, is_slow)
    )


def compute_duration_distribution(log: DataFrame) -> DataFrame:
    """Compute the count, maximum duration and approximate duration quantiles of each notebook's successful runs."""
    return (
        filter_timed_successes(log)
        .groupBy("notebook_name")
        .agg(
            F.count("*").alias("runs"),
            F.max("duration_sec").alias("max_sec"),
            *quantiles("duration_sec", p50_sec=0.5, p95_sec=0.95, p99_sec=0.99),
        )
    )
