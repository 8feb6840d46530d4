"""Load a backlog of snapshots as logged runs, and reconcile each load against the catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from lakescope.functions.times import moment
from lakescope.jobs.history import HistoryTable
from lakescope.jobs.run_log import RunLog
from lakescope.operators.exits import SUCCESS
from lakescope.operators.scd2 import PRODUCTS
from lakescope.session import run_concurrently
from lakescope.sources.stored import StoredTable

HISTORY_NAME = "sku_scd2_history"
LOG_NAME = "notebook_execution_log"
JOB_NAME = "nb_load_sku_history"

_RECONCILIATION_SCHEMA = (
    "snapshot_ts timestamp_ntz, log_id bigint, pipeline_run_id string, status string, duration_sec int, "
    "source_rows bigint, expired_rows bigint, inserted_rows bigint, history_rows bigint, current_rows bigint, "
    "log_rows bigint"
)


def load_and_reconcile(
    snapshots_df: DataFrame,
    seed_history_df: DataFrame,
    seed_log_df: DataFrame,
    location: str,
    history_name: str = HISTORY_NAME,
    log_name: str = LOG_NAME,
) -> DataFrame:
    """Load snapshots and return one row per `snapshot_ts` with its run and source, expired and inserted row counts.

    The history and run log are seeded, stored under `location`, and registered in the catalog by name. Each of a
    load's three commits can be checked for completion, so a restart resumes from the first missing commit.
    """
    spark = snapshots_df.sparkSession
    history, run_log, snapshot_counts = run_concurrently(
        spark,
        HistoryTable(
            spark, f"{location}/history", PRODUCTS, seed_history_df, history_name
        ).create_if_absent,
        partial(
            RunLog(spark, f"{location}/run_log", log_name).create_if_absent, seed_log_df
        ),
        snapshots_df.groupBy("snapshot_ts").count().collect,
    )
    reconciliation = StoredTable(spark, f"{location}/reconciliation")
    if not reconciliation.exists:
        empty_df = spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{_RECONCILIATION_SCHEMA}>>"))
        )
        reconciliation.append(
            empty_df,
            {
                **_count_history_rows(spark, history_name).asDict(),
                "log_id": run_log.highest_id(),
                "loads": [],
            },
        )

    for snapshot_ts, source_rows in sorted(snapshot_counts):
        checkpoint = reconciliation.notes
        if snapshot_ts.isoformat() in checkpoint["loads"]:
            continue
        run_id = f"sku-load-{len(checkpoint['loads']) + 1}"
        is_successful_run = (col("pipeline_run_id") == run_id) & (
            col("status") == SUCCESS
        )
        is_successful_run &= col("log_id") > checkpoint["log_id"]
        if (
            snapshot_ts not in history.snapshots
            or run_log.read().filter(is_successful_run).isEmpty()
        ):
            source_df = snapshots_df.filter(col("snapshot_ts") == moment(snapshot_ts))
            run_log.run(run_id, JOB_NAME, partial(history.load, source_df, snapshot_ts))

        run_agg = any_value(
            when(
                is_successful_run,
                struct("log_id", "pipeline_run_id", "status", "duration_sec"),
            ),
            True,
        )
        counts, (run, log_rows) = run_concurrently(
            spark,
            partial(_count_history_rows, spark, history_name),
            spark.table(log_name).agg(run_agg, count("*")).first,
        )
        inserted_rows = counts.history_rows - checkpoint["history_rows"]
        expired_rows = checkpoint["current_rows"] + inserted_rows - counts.current_rows
        metrics = struct(
            moment(snapshot_ts),
            *map(
                lit, (*run, source_rows, expired_rows, inserted_rows, *counts, log_rows)
            ),
        )
        metrics_df = spark.range(1, numPartitions=1).select(
            metrics.cast(f"struct<{_RECONCILIATION_SCHEMA}>").alias("load")
        )
        metadata = {
            **counts.asDict(),
            "log_id": run.log_id,
            "loads": [*checkpoint["loads"], snapshot_ts.isoformat()],
        }
        reconciliation.append(metrics_df.select("load.*"), metadata)
    return reconciliation.read()


def _count_history_rows(spark: SparkSession, history_name: str) -> Row:
    count_aggs = count("*").alias("history_rows"), count_if("is_current").alias(
        "current_rows"
    )
    return spark.table(history_name).agg(*count_aggs).first()
