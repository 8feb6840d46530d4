"""The persisted run log, its alert outbox, and a job wrapper that writes to both."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakescope.functions.times import moment, utc_now
from lakescope.operators.exits import (
    FAILED,
    LOG_FIELDS,
    PAYLOAD_MEMBERS,
    SUCCESS,
    TEXT_LIMITS,
    alerts,
    log_rows,
    rejected_exits,
)
from lakescope.operators.numbering import max_used_id
from lakescope.operators.ordered import OrderedGroups, position
from lakescope.session import run_concurrently, materialize, temporary_pins
from lakescope.sources.files import sanitize_utf8
from lakescope.sources.stored import StoredTable, View

Result = TypeVar("Result")

LOG_COLUMNS = ["log_id", *LOG_FIELDS, "logged_at"]


class RunLog:
    """Run log tables under one location: `entries`, `rejected` exits, and an `outbox` of alert cards as JSON Lines.

    Every row stores its source `exit_id`, so resubmitting exits is idempotent. This class does not send alerts; a
    separate consumer reads them from the outbox. If `name` is given, the log is exposed as a SQL view of that name.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self._spark = spark
        self.entries = StoredTable(
            spark, f"{location}/entries", view=View(name, LOG_COLUMNS) if name else None
        )
        self.rejected = StoredTable(spark, f"{location}/rejected")
        self.outbox = StoredTable(spark, f"{location}/outbox", "json")

    def create_if_absent(self, seed: DataFrame) -> RunLog:
        """Create the log if it does not exist, seeding it with the rows of an existing log."""
        entries = to_log_entries(seed.withColumn("exit_id", lit(None).cast("bigint")))
        self.entries.create_if_absent(entries, {"highest_id": F.max("log_id")})
        return self

    def read(self) -> DataFrame:
        """Return the log without the internal columns used to deduplicate exits."""
        return self.entries.read().select(LOG_COLUMNS)

    def highest_id(self) -> int:
        return self.entries.notes.get("highest_id") or 0

    def append(
        self, exits: DataFrame, logged_at: datetime | str | None = None
    ) -> RunLog:
        """Append the exits that are not logged yet, assigning consecutive ids in the order they were reported."""
        run_concurrently(
            self._spark,
            lambda: _retry_on_conflict(
                self.entries,
                lambda: self._append_entries(exits, logged_at or utc_now()),
            ),
            lambda: _append_new(self.rejected, exits, rejected_exits),
        )
        return self

    def queue_alerts(self, exits: DataFrame) -> RunLog:
        """Add an alert card to the outbox for every failed exit that does not have one yet."""
        _append_new(self.outbox, exits.drop("exit_payload"), alerts)
        return self

    @contextmanager
    def logged(self, pipeline_run_id: str, notebook_name: str) -> Iterator[None]:
        """Log the block or decorated function as one run. On failure, log the error, queue an alert and re-raise."""
        for name, text in (
            ("pipeline_run_id", pipeline_run_id),
            ("notebook_name", notebook_name),
        ):
            if len(text) > TEXT_LIMITS[name]:
                raise ValueError(f"{name} exceeds {TEXT_LIMITS[name]} characters")
        started = utc_now()
        try:
            yield
        except BaseException as error:
            self._log_own_exit(
                pipeline_run_id,
                notebook_name,
                started,
                FAILED,
                str(error) or repr(error),
            )
            raise
        self._log_own_exit(pipeline_run_id, notebook_name, started, SUCCESS, None)

    def run(
        self, pipeline_run_id: str, notebook_name: str, job: Callable[[], Result]
    ) -> Result:
        """Run `job` inside `logged` and return its result."""
        with self.logged(pipeline_run_id, notebook_name):
            return job()

    def attempt(
        self, pipeline_run_id: str, notebook_name: str, job: Callable[[], object]
    ) -> Exception | None:
        """Like `run`, but return the job's exception, if any, instead of raising it. Logging errors still propagate."""
        job_error = None
        try:
            with self.logged(pipeline_run_id, notebook_name):
                try:
                    job()
                except Exception as error:
                    job_error = error
                    raise
        except Exception as error:
            if error is not job_error:
                raise
        return job_error

    def compact(self) -> RunLog:
        """Fully compact all tables; appends only compact incrementally. Not safe with concurrent writers."""
        for table in (self.entries, self.rejected, self.outbox):
            table.compact()
        return self

    def _append_entries(self, exits: DataFrame, logged_at: datetime | str) -> None:
        max_id = self.highest_id()
        with temporary_pins(self._spark):
            new_rows = materialize(log_rows(_filter_new_exits(self.entries, exits)))
            numbered = OrderedGroups(new_rows, [], ["reported_at", "exit_id"]).annotate(
                new_rows, place=position()
            )
            entries = numbered.withColumns(
                {"log_id": col("place") + max_id, "logged_at": moment(logged_at)}
            )
            self.entries.append(
                to_log_entries(entries), {"highest_id": max_used_id("log_id", max_id)}
            )

    def _log_own_exit(
        self, run_id: str, name: str, started: datetime, status: str, error: str | None
    ) -> None:
        ended = utc_now()
        payload = json.dumps(
            dict(
                zip(
                    PAYLOAD_MEMBERS,
                    (name, status, started.isoformat(), ended.isoformat(), error),
                )
            )
        )
        run_df = self._spark.range(1, numPartitions=1).withColumns(
            {
                # This exit has no scheduler-assigned id. A random negative id avoids collisions with scheduler ids.
                "exit_id": lit(-1 - secrets.randbits(62)).cast("bigint"),
                "pipeline_run_id": lit(run_id),
                "notebook_name": lit(name),
                "status": lit(status),
                "start_time": moment(started),
                "end_time": moment(ended),
                "duration_sec": lit(int((ended - started).total_seconds())),
                "error_message": lit(error and sanitize_utf8(error)).cast("string"),
                "logged_at": moment(ended),
            }
        )

        def append_entry() -> None:
            log_id = self.highest_id() + 1
            numbered = run_df.withColumn("log_id", lit(log_id).cast("bigint"))
            metadata = {
                "highest_id": log_id,
                **({"last_own_failure": log_id} if status == FAILED else {}),
            }
            self.entries.append(to_log_entries(numbered, lit(payload)), metadata)

        _retry_on_conflict(self.entries, append_entry)
        _retry_on_conflict(self.outbox, self._alert_own_failures)

    def _alert_own_failures(self) -> None:
        """Queue alerts from the logged failures, which also recovers any alert missed by an interrupted run."""
        alerted_id, logged_id = (
            table.notes.get("last_own_failure", 0)
            for table in (self.outbox, self.entries)
        )
        if logged_id > alerted_id:
            runs = self.entries.read().filter(
                (col("log_id") > alerted_id) & col("exit_payload").isNotNull()
            )
            exits = runs.withColumnsRenamed(
                {"error_message": "activity_error", "end_time": "reported_at"}
            )
            self.outbox.append(alerts(exits), {"last_own_failure": logged_id})


def _retry_on_conflict(table: StoredTable, write: Callable[[], object]) -> None:
    """Refresh `table` and call `write`, retrying whenever a concurrent writer commits first."""
    while True:
        table.refresh()
        with suppress(FileExistsError):
            write()
            return


def to_log_entries(df: DataFrame, exit_payload: Column | None = None) -> DataFrame:
    """Select the `entries` columns. A payload is stored only for wrapper runs, which no scheduler records."""
    payload = lit(None).cast("string") if exit_payload is None else exit_payload
    return df.select(*LOG_COLUMNS, "exit_id", payload.alias("exit_payload"))


def _append_new(
    table: StoredTable, exits: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    _retry_on_conflict(
        table, lambda: table.append(transform(_filter_new_exits(table, exits)))
    )


def _filter_new_exits(table: StoredTable, exits: DataFrame) -> DataFrame:
    """Return one row per `exit_id` not yet in the table. Rows sharing an id are assumed to be exact duplicates.

    Ids mostly increase over time, so the lower bound lets Parquet predicate pushdown skip most of a large table.
    """
    if not table.exists:
        return exits.distinct()
    recent = table.read().filter(col("exit_id") >= exits.agg(F.min("exit_id")).scalar())
    return exits.distinct().join(recent, "exit_id", "left_anti")
