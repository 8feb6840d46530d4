"""Streaming jobs for notebook exit events, deduplicated by `exit_id` regardless of late or repeated delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, struct, window
from pyspark.sql.streaming import DataStreamWriter

from lakescope.functions.numbers import percent
from lakescope.functions.times import moment, time_bucket, utc_now
from lakescope.jobs.run_log import RunLog, to_log_entries
from lakescope.operators.exits import alerts, log_rows, rejected_exits
from lakescope.operators.numbering import assign_sequential_ids
from lakescope.operators.run_health import failed, succeeded
from lakescope.session import run_concurrently
from lakescope.sources.folded import MergeOnReadTable
from lakescope.sources.stored import StoredTable
from lakescope.streaming.batches import Batch, for_each_first_arrival

BURST_GAP_MINUTES = 30


def log_exits(exits: DataFrame, location: str) -> DataStreamWriter:
    """Write each exit to the `RunLog` at `location` as an entry or a rejection, plus an alert for each failure."""

    def append_log_entries(batch: Batch, log: RunLog) -> None:
        if batch.is_new_to(log.entries):
            numbered_df, id_range = assign_sequential_ids(
                log_rows(batch.rows), "log_id", after=log.highest_id()
            )
            entries = to_log_entries(
                numbered_df.withColumn("logged_at", moment(utc_now()))
            )
            log.entries.append(
                entries, {**batch.receipt, "highest_id": id_range.stop - 1}
            )

    def append_if_new(batch: Batch, table: StoredTable, df: DataFrame) -> None:
        if batch.is_new_to(table):
            table.append(df, batch.receipt)

    def write_batch(batch: Batch) -> None:
        log = RunLog(exits.sparkSession, location)
        run_concurrently(
            exits.sparkSession,
            lambda: append_log_entries(batch, log),
            lambda: append_if_new(batch, log.rejected, rejected_exits(batch.rows)),
            lambda: append_if_new(batch, log.outbox, alerts(batch.rows)),
        )

    return for_each_first_arrival(exits, "exit_id", location, write_batch)


def open_run_windows_table(spark: SparkSession, location: str) -> MergeOnReadTable:
    """Open the table of run counts, failure counts and failure rates per notebook and time window."""

    def aggregate_windows(windows: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in ("runs", "failures")]
        totals = windows.groupBy("notebook_name", "window_start", "window_end").agg(
            *agg_exprs
        )
        return totals.withColumn("failure_pct", percent("failures", "runs"))

    return MergeOnReadTable(spark, location, aggregate_windows)


def track_failure_rates(
    exits: DataFrame,
    location: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Upsert the sliding windows affected by each micro-batch into the run windows table."""

    def upsert_batch(batch: Batch) -> None:
        table = open_run_windows_table(exits.sparkSession, location)
        if batch.is_new_to(table):
            runs = batch.rows.select(
                "*", window("reported_at", window_duration, slide_duration)
            ).select(
                "notebook_name",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                lit(1).alias("runs"),
                failed().cast("int").alias("failures"),
            )
            table.merge_in(runs, batch.receipt)

    completed_runs = exits.filter(
        col("notebook_name").isNotNull() & (failed() | succeeded())
    )
    completed_runs = completed_runs.select(
        "exit_id", "notebook_name", "status", "reported_at"
    )
    return for_each_first_arrival(completed_runs, "exit_id", location, upsert_batch)


def open_incidents_table(
    spark: SparkSession, location: str, gap_minutes: int = BURST_GAP_MINUTES
) -> MergeOnReadTable:
    """Open the incidents table, with one row per series of a notebook's failures at most `gap_minutes` apart."""
    return MergeOnReadTable(
        spark, location, lambda bursts: merge_bursts(bursts, gap_minutes)
    )


def track_bursts(
    exits: DataFrame, location: str, gap_minutes: int = BURST_GAP_MINUTES
) -> DataStreamWriter:
    """Merge the failures in each micro-batch into the incidents table at `location`."""
    failures = exits.filter(col("notebook_name").isNotNull() & failed()).select(
        "notebook_name",
        col("reported_at").alias("burst_start"),
        col("reported_at").alias("burst_end"),
        lit(1).cast("bigint").alias("failures"),
        col("exit_id").alias("first_exit_id"),
        col("activity_error").alias("first_error"),
    )

    def upsert_batch(batch: Batch) -> None:
        table = open_incidents_table(exits.sparkSession, location, gap_minutes)
        if batch.is_new_to(table):
            table.merge_in(batch.rows, batch.receipt)

    return for_each_first_arrival(failures, "first_exit_id", location, upsert_batch)


def merge_bursts(bursts: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each notebook's bursts, merging any that starts within `gap_minutes` of an earlier burst's end.

    Bursts that start in the same `gap_minutes` time bucket always belong to the same session. Pre-aggregating them
    limits each notebook's window partition to one row per bucket, regardless of the number of failures.
    """

    def aggregate_groups(df: DataFrame) -> DataFrame:
        first_failure = F.min(
            struct("burst_start", "first_exit_id", "first_error")
        ).alias("first")
        agg_exprs = F.max("burst_end").alias("burst_end"), F.sum("failures").alias(
            "failures"
        )
        return (
            df.groupBy("notebook_name", "group")
            .agg(first_failure, *agg_exprs)
            .select("*", "first.*")
            .select(bursts.columns)
        )

    buckets = aggregate_groups(
        bursts.withColumn("group", time_bucket(col("burst_start"), gap_minutes * 60))
    )
    window_spec = Window.partitionBy("notebook_name").orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("burst_start") > prev_max_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return aggregate_groups(
        buckets.withColumn("is_apart", is_new_session).withColumn(
            "group", count_if("is_apart").over(window_spec)
        )
    )
