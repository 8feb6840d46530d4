"""Helpers for building small test inputs and comparing results."""

import glob
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakescope.sources.hadoop import HadoopFiles
from lakescope.sources.tables import SCHEMAS


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_checks_concurrently(names, check):
    """Run `check(name)` for each name in a thread pool, since small jobs leave most cores idle.

    Returns a completed future per name, whose `result()` re-raises any exception from the check.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


def evaluate(spark, schema, rows, expression):
    """Evaluate `expression` on each row and return the values in input order."""
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


def write_files(root, files):
    for path, data in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
    return str(root)


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for file in glob.glob(f"{data_dir}/*.parquet"):
            conn.read_parquet(file).create_view(
                os.path.basename(file).removesuffix(".parquet")
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return f"{value:.11g}" if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert multiset equality of rows, matching columns by position. Accepts DataFrames, dicts or tuples."""
    actual, expected = (
        Counter(
            map(
                _normalize_value,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(number, *, after=False):
    """Inject a failure just before (or `after`) the `number`th file is published, and expect the block to raise it."""
    original_publish, calls = HadoopFiles.publish, []

    @contextmanager
    def failing_publish(self, file, *, replace):
        calls.append(file)
        should_fail = len(calls) == number
        with original_publish(self, file, replace=replace) as stream:
            yield stream
            if should_fail and not after:
                raise RuntimeError("stopped by the test")
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFiles, "publish", failing_publish)
        yield
