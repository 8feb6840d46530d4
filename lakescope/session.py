"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lakescope.sources.hadoop import HadoopFiles

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 << 20
SMALL_INPUT_BYTES_PER_CORE = 32 << 20
CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for every column expression costs more than planning a wide profile does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A scan or a streaming micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_materialized_folders: ContextVar[list[str] | None] = ContextVar(
    "pinned_folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on a caller-provided session."""
    builder = SparkSession.builder.appName("lakescope").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="lakescope-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/lakescope-{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a `new_folder` path registered for cleanup by the enclosing `temporary_pins` block, if any."""
    folder = new_folder(spark, label)
    if (scratch_folders := _materialized_folders.get()) is not None:
        scratch_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to the shared folder and reading them back.

    The result has no lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, "pinned"))


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, including `materialize` output. Store final results elsewhere."""
    scratch_folders: list[str] = []
    token = _materialized_folders.set(scratch_folders)
    try:
        yield
    finally:
        _materialized_folders.reset(token)
        for folder in scratch_folders:
            files = HadoopFiles(spark, folder)
            files.system.delete(files.path(folder), True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build()`, then delete the intermediate results it materialized."""
    folder = new_scratch_folder(spark, "pinned")
    with temporary_pins(spark):
        return _write_and_read_back(build(), folder)


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to a few megabytes for queries in the block.

    Each batch is copied several times off-heap during transfer, and large rows fill it up to Spark's size limit.
    """
    previous_value = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_value)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def spread(
    rows: DataFrame, by: str, small_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input on `by` so that it uses all cores. Return larger inputs unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
    return (
        rows.repartition(parallelism, by)
        if input_bytes < parallelism * small_per_core
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. All steps finish before any error is raised."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
