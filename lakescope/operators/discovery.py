"""Discover the tables of a feed: merged schemas, sizes, profiles and keys.

All tables are processed in the same few Spark jobs, grouped by table name, so scheduling overhead does not
grow with the number of tables and a large table is distributed across the cluster.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lakescope.functions.lists import collect_in_order, prepend_null
from lakescope.functions.numbers import bytes_to_megabytes
from lakescope.operators.joins import lookup
from lakescope.operators.profile import with_null_pct
from lakescope.session import materialize
from lakescope.sources.feeds import read_column_values, read_footers, read_key_values
from lakescope.sources.partitions import profile_partition_columns

# HLL sketch error is about 1.6%, so a column with an estimated distinct ratio below this is ruled out as a key.
MIN_KEY_DISTINCT_RATIO = 0.8
BROADCAST_BYTES = 32 << 20

_COLUMN_KEYS = ["table_name", "column_key"]


class Discovery:
    """Schema discovery and profiling for a feed. Columns merge by case-insensitive name, in file path order."""

    def __init__(self, feed: DataFrame):
        self._feed = feed
        self._is_partitioned = "partitions" in feed.columns

    @cached_property
    def _footers(self) -> DataFrame:
        return (
            materialize(read_footers(self._feed))
            if self._is_partitioned
            else read_footers(self._feed)
        )

    @cached_property
    def _partition_columns(self) -> DataFrame:
        return materialize(profile_partition_columns(self._footers))

    @cached_property
    def tables(self) -> DataFrame:
        """One row per table, from footers only: size, merged `fields`, and an `error` if the schema merge fails.

        The `partition_columns` come last in `fields`, in folder nesting order.
        """
        # Position 0 represents the file itself, so one aggregation yields both table and column metrics.
        entries = prepend_null("fields")
        occurrence = struct("file_path", "position", "field")
        columns = (
            self._footers.select("*", posexplode(entries).alias("position", "field"))
            .groupBy("table_name", "field.column_key")
            .agg(
                count_if("is_data").alias("files"),
                F.sum(when(col("is_data"), col("file_size_bytes"))).alias("bytes"),
                F.sum("row_count").alias("rows"),
                F.min("error").alias("error"),
                F.min(occurrence).alias("first_use"),
                (F.min("field.type") != F.max("field.type")).alias("types_differ"),
                count_if(~col("field.nullable")).alias("required_in"),
                F.min(_file_metric("partitions.key")).alias("keys"),
                F.max(_file_metric("partitions.key")).alias("other_keys"),
            )
        )
        column = when(col("column_key").isNotNull(), struct("first_use", "required_in"))
        tables = columns.groupBy("table_name").agg(
            F.max("files").alias("file_count"),
            zeroifnull(F.max(_table_metric("bytes"))).alias("total_bytes"),
            F.max(_table_metric("rows")).alias("row_count"),
            F.min("error").alias("error"),
            F.min(when(col("types_differ"), col("column_key"))).alias("conflict"),
            sort_array(collect_list(column)).alias("columns"),
            coalesce(F.min("keys"), array()).alias("partition_columns"),
            (F.min("keys") != F.max("other_keys")).alias("layouts_differ"),
        )
        fields = transform(
            "columns",
            lambda c: c.first_use.field.withField(
                "nullable", c.required_in < col("file_count")
            ),
        )
        if self._is_partitioned:
            field = struct(
                "column_key",
                col("column_key").alias("name"),
                "type",
                lit(True).alias("nullable"),
            )
            added = self._partition_columns.groupBy("table_name").agg(
                collect_in_order(field, "level").alias("added")
            )
            tables = tables.join(added, "table_name", "left")
            fields = concat(fields, coalesce("added", array()))
        error = coalesce(
            "error",
            when(col("layouts_differ"), "the files lie below different partition keys"),
            when(col("file_count") == 0, "the folder holds no Parquet file"),
            concat(lit("the files disagree on the type of column "), "conflict"),
        )
        return materialize(
            tables.select(
                "table_name",
                "file_count",
                "total_bytes",
                bytes_to_megabytes("total_bytes").alias("total_mb"),
                "row_count",
                fields.alias("fields"),
                "partition_columns",
                error.alias("error"),
            )
        )

    def merge_conflicts(self) -> DataFrame:
        """Return every problem that prevents a table's schema merge, with the affected files and columns."""
        footers = materialize(read_footers(self._feed))
        no_files = (
            footers.groupBy("table_name")
            .agg(bool_or("is_data").alias("found"))
            .filter(~col("found"))
        )
        unreadable = footers.filter(col("is_data") & col("error").isNotNull())
        columns = footers.select(
            "table_name", "file_path", posexplode("fields").alias("position", "field")
        )
        columns = columns.select(
            "*", "field.column_key", col("field.type").alias("found_type")
        )
        expected_types = (
            columns.groupBy(_COLUMN_KEYS)
            .agg(
                min_by("found_type", struct("file_path", "position")).alias(
                    "expected_type"
                ),
                (F.min("found_type") != F.max("found_type")).alias("types_differ"),
            )
            .filter("types_differ")
        )
        conflicts = lookup(columns, expected_types, _COLUMN_KEYS, "inner").filter(
            "found_type != expected_type"
        )
        problems = conflicts.select(
            "table_name",
            lit("type_conflict").alias("problem"),
            "file_path",
            col("column_key").alias("column_name"),
            "expected_type",
            "found_type",
        )
        for file_problems in (
            no_files.select("table_name", lit("no_files").alias("problem")),
            unreadable.select(
                "table_name", lit("unreadable").alias("problem"), "file_path"
            ),
        ):
            problems = problems.unionByName(file_problems, allowMissingColumns=True)
        return problems

    def profile(self, *, exact: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return `tables` with data read errors added, and the column profile of the error-free tables.

        Unless `exact` is set, distinct counts are HLL estimates. Only columns with no nulls, no observed duplicates
        and an estimate close to the row count are re-read and shuffled to compute `likely_pk_candidate`.
        """
        mergeable = self.tables.filter(col("error").isNull()).select("table_name")
        values = read_column_values(self._files_of(mergeable))
        counts = materialize(_exact_counts(values) if exact else _approx_counts(values))
        tables = self._with_read_errors(counts)
        columns = (
            tables.filter(col("error").isNull() & (col("row_count") > 0))
            .select(
                "table_name",
                "row_count",
                "partition_columns",
                posexplode("fields").alias("index", "field"),
            )
            .select("*", "field.column_key")
            .withColumn(
                "is_partition", array_contains("partition_columns", col("column_key"))
            )
        )
        partition_columns = columns.filter("is_partition")
        columns = _with_counts(columns.filter("not is_partition"), counts)
        columns = (
            columns.withColumn("exact_count", col("distinct_count"))
            if exact
            else self._recount(columns)
        )
        if self._is_partitioned:
            partition_counts = _with_counts(partition_columns, self._partition_columns)
            partition_counts = partition_counts.withColumn(
                "exact_count", col("distinct_count")
            )
            columns = columns.unionByName(partition_counts, allowMissingColumns=True)
        profile = columns.select(
            "table_name",
            (col("index") + 1).alias("position"),
            col("field.name").alias("column_name"),
            col("field.type").alias("column_type"),
            "is_partition",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            coalesce("exact_count", "distinct_count").alias("distinct_count"),
            equal_null("exact_count", "row_count").alias("likely_pk_candidate"),
        )
        return tables, with_null_pct(profile)

    def check_keys(self, declared_keys: DataFrame) -> DataFrame:
        """Validate the declared `primary_keys` of each `table_name` and return a `verdict` per table."""
        keys = transform("primary_keys", lambda name: lower(name)).alias("column_keys")
        declared_keys = declared_keys.select("table_name", keys)
        has_key = coalesce(array_size("column_keys") > 0, lit(False))
        mergeable = self.tables.filter(col("error").isNull())
        tables_to_check = declared_keys.filter(has_key).join(
            mergeable, "table_name", "left_semi"
        )
        counts = materialize(
            _exact_counts(read_key_values(self._files_of(tables_to_check)))
        )
        non_null_count = zeroifnull("filled")
        distinct_count = zeroifnull("distinct_count")
        skip_reason = (
            when(~has_key, "no_key")
            .when(col("fields").isNull() | col("error").isNotNull(), "unreadable")
            .when(
                size(array_except("column_keys", "fields.column_key")) > 0,
                "unknown_column",
            )
        )
        verdict = coalesce(
            skip_reason,
            when(distinct_count == col("row_count"), "holds").otherwise("violated"),
        )
        return (
            declared_keys.join(self._with_read_errors(counts), "table_name", "left")
            .join(counts.filter(col("column_key").isNotNull()), "table_name", "left")
            .select(
                "table_name",
                verdict.alias("verdict"),
                when(skip_reason.isNull(), col("row_count")).alias("row_count"),
                when(skip_reason.isNull(), col("row_count") - non_null_count).alias(
                    "null_key_rows"
                ),
                when(skip_reason.isNull(), non_null_count - distinct_count).alias(
                    "surplus_rows"
                ),
            )
        )

    def _recount(self, columns: DataFrame) -> DataFrame:
        """Add `exact_count`, the exact distinct count, for candidate key columns."""
        candidates = columns.filter(
            (col("filled") == col("row_count")) & (col("most_rows") == 1)
        )
        candidates = candidates.filter(
            col("distinct_count") >= MIN_KEY_DISTINCT_RATIO * col("row_count") - 2
        )
        to_read = materialize(
            candidates.groupBy("table_name").agg(
                collect_list("column_key").alias("column_keys")
            )
        )
        counts = _exact_counts(read_column_values(self._files_of(to_read)))
        return columns.join(
            counts.select(*_COLUMN_KEYS, col("distinct_count").alias("exact_count")),
            _COLUMN_KEYS,
            "left",
        )

    def _files_of(self, tables: DataFrame) -> DataFrame:
        """Join the feed's data files to `tables`, keeping the columns of both.

        Rows with `file_bytes` must not be shuffled, so `tables` is then broadcast in buckets of about `BROADCAST_BYTES`.
        """
        files = self._feed.filter("is_data")
        if "file_bytes" not in files.columns:
            return lookup(files, tables, ["table_name"], "inner")
        (size_bytes,) = tables.agg(F.sum(octet_length(to_json(struct("*"))))).first()
        num_buckets = math.ceil((size_bytes or 1) / BROADCAST_BYTES)
        buckets = (
            tables.filter(pmod(xxhash64("table_name"), lit(num_buckets)) == i)
            for i in range(num_buckets)
        )
        return reduce(
            DataFrame.union,
            [files.join(broadcast(bucket), "table_name") for bucket in buckets],
        )

    def _with_read_errors(self, counts: DataFrame) -> DataFrame:
        failures = counts.filter(col("column_key").isNull()).select(
            "table_name", "read_error"
        )
        tables = self.tables.join(failures, "table_name", "left")
        return tables.withColumn("error", coalesce("error", "read_error")).drop(
            "read_error"
        )


def _with_counts(columns: DataFrame, counts: DataFrame) -> DataFrame:
    return columns.join(counts, _COLUMN_KEYS, "left").fillna(
        0, ["filled", "distinct_count"]
    )


def _file_metric(metric: str) -> Column:
    return when(col("position") == 0, col(metric))


def _table_metric(metric: str) -> Column:
    """Return `metric` for table- or file-level rows, and null for column-level rows."""
    return when(col("column_key").isNull(), col(metric))


def _counts(values: DataFrame, distinct_count: Column) -> DataFrame:
    return values.groupBy(_COLUMN_KEYS).agg(
        F.sum("rows").alias("filled"),
        least(distinct_count, F.sum("rows")).alias("distinct_count"),
        F.max("rows").alias("most_rows"),
        F.min(_table_metric("value")).cast("string").alias("read_error"),
    )


def _approx_counts(values: DataFrame) -> DataFrame:
    """Estimate counts per column. `most_rows` only detects duplicates within a batch, so it cannot prove uniqueness."""
    return _counts(values, hll_sketch_estimate(hll_sketch_agg(xxhash64("value"))))


def _exact_counts(values: DataFrame) -> DataFrame:
    return _counts(
        values.groupBy(*_COLUMN_KEYS, "value").agg(F.sum("rows").alias("rows")),
        count("*"),
    )


def build_discovery_report(tables: DataFrame, profile: DataFrame) -> DataFrame:
    """Return one row per table and column. A failed or empty table gets a single row with a null `column_name`."""
    is_ok = col("error").isNull()
    return tables.join(profile.drop("row_count"), "table_name", "left").select(
        "table_name",
        "column_name",
        when(is_ok, "ok").otherwise("error").alias("status"),
        "file_count",
        "total_bytes",
        when(is_ok, col("row_count")).alias("row_count"),
        when(col("is_partition"), col("column_type")).alias("partition_type"),
        "null_count",
        "null_pct",
        "distinct_count",
        "likely_pk_candidate",
    )
