"""Load each table of a feed into its own target table, as configured in the registry.

All tables share the same few Spark jobs. Tasks copy the selected rows of each source file into a new folder of its
target. A single commit to the `manifest`, which has one row per target, then publishes the folders of the tables that
loaded successfully, so an interrupted load never leaves a target partially updated.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    exists,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    map_zip_with,
    sha2,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from lakescope.operators.discovery import Discovery
from lakescope.operators.joins import lookup
from lakescope.operators.registry import get_latest_settings
from lakescope.session import materialize, temporary_pins
from lakescope.sources.columnar import ColumnarSplit, to_spark_type, to_sql_type
from lakescope.sources.feeds import format_file_error, list_feed_files
from lakescope.sources.files import (
    File,
    plan_file_splits,
    map_files,
    qualify_location,
    resolve_filesystem,
)
from lakescope.sources.stored import StoredTable

WATERMARK_TYPES = ("date", "timestamp")
ROW_GROUP_BYTES = 64 << 20

_TARGET_TYPE = (
    "struct<folders:array<string>,fields:array<struct<column_key:string,name:string,type:string,nullable:boolean>>,"
    "rows:bigint,greatest:map<string,timestamp_ntz>>"
)
_COPY_RESULT_SCHEMA = "table_name string, rows bigint, column_key string, greatest timestamp_ntz, error string"
_OUTCOME_COLUMNS = [
    "table_name",
    "load_no",
    "status",
    "rows_written",
    "target_rows",
    "watermark",
    "error",
]


class Targets:
    """The target tables under one location. The `manifest` also records the outcome of every table load."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = qualify_location(spark, location)
        self.manifest = StoredTable(spark, f"{self._location}/manifest")

    def read(self, table_name: str) -> DataFrame:
        """Read a target table with its merged schema. Columns added by a later load are null in earlier rows."""
        target = (
            self._targets()
            .where(col("table_name") == table_name)
            .select("target.folders")
            .first()
        )
        if target is None:
            raise FileNotFoundError(
                f"{table_name} has never been loaded into {self._location}"
            )
        return self._spark.read.parquet(
            *[f"{self._location}/{folder}" for folder in target.folders],
            mergeSchema=True,
        )

    def outcomes(self) -> DataFrame:
        """Return one row per load and enabled table. A `FAILED` load has an `error` and leaves its target unchanged."""
        return self.manifest.read(
            [part for part in self.manifest.parts if part != "targets"]
        ).select(_OUTCOME_COLUMNS)

    def load(self, registry: DataFrame, base_path: str) -> Targets:
        """Load every table that is not disabled by its latest registry entry from its folder under `base_path`.

        An `incremental` load appends the rows after the target's high watermark, or all rows if the target is
        empty. Any other load type overwrites the target.
        """
        load_no = self.manifest.version + 1
        folder = concat(
            lit(f"data/{load_no:08d}-{uuid.uuid4().hex[:12]}/"), sha2("table_name", 224)
        )
        with temporary_pins(self._spark):
            feed = list_feed_files(self._spark, base_path)
            plan = materialize(self._plan(registry, feed).withColumn("folder", folder))
            results = materialize(_with_copy_results(plan, self._copy(feed, plan)))
            targets = self._targets().join(results, "table_name", "left_anti")
            targets = targets.union(
                results.where("target is not null").select(targets.columns)
            )
            outcomes = results.withColumn("load_no", lit(load_no)).select(
                _OUTCOME_COLUMNS
            )
            part = coalesce(concat(lit("load-"), "load_no"), lit("targets"))
            self.manifest.write(
                targets.unionByName(outcomes, allowMissingColumns=True), part
            )
        return self

    def _targets(self) -> DataFrame:
        if self.manifest.exists:
            return self.manifest.read(["targets"]).select("table_name", "target")
        return self._spark.range(0).select(
            lit("").alias("table_name"), lit(None).cast(_TARGET_TYPE).alias("target")
        )

    def _plan(self, registry: DataFrame, feed: DataFrame) -> DataFrame:
        """Return each enabled table with its source `fields`, current `target` and any `error` found from footers."""
        entries = materialize(
            get_latest_settings(registry)
            .where(~equal_null("enabled", lit(False)))
            .select(
                "table_name",
                equal_null("load_type", lit("incremental")).alias("is_incremental"),
                lower("watermark_column").alias("watermark_key"),
            )
        )
        sources = Discovery(lookup(feed, entries, ["table_name"], "left_semi")).tables
        has_watermark = exists(
            "fields",
            lambda new: equal_null(new.column_key, "watermark_key")
            & new["type"].isin(*WATERMARK_TYPES),
        )
        type_conflicts = F.filter(
            "fields",
            lambda new: exists(
                "kept.fields",
                lambda old: (old.column_key == new.column_key)
                & (old["type"] != new["type"]),
            ),
        )
        error = coalesce(
            "error",
            when(isnull("fields"), "the feed has no such folder"),
            concat(
                lit("the target has another type for column "),
                get(type_conflicts, 0)["name"],
            ),
            when(
                col("is_incremental") & ~has_watermark,
                "the watermark column is no date or timestamp column",
            ),
        )
        return (
            entries.join(
                sources.select("table_name", "fields", "error"), "table_name", "left"
            )
            .join(self._targets(), "table_name", "left")
            .withColumn("kept", when(col("is_incremental"), col("target")))
            .withColumn("error", error)
            .withColumn("fields", _merge_fields(col("kept.fields"), col("fields")))
        )

    def _copy(self, feed: DataFrame, plan: DataFrame) -> DataFrame:
        copy_specs = plan.where("error is null").select(
            "table_name",
            concat(lit(f"{self._location}/"), "folder").alias("folder"),
            col("fields.name").alias("names"),
            when(col("kept.rows") > 0, col("watermark_key")).alias("watermark_key"),
            try_element_at("kept.greatest", "watermark_key").alias("watermark"),
        )
        files = feed.where("is_data").select(
            "table_name", "file_path", "file_size_bytes", "location"
        )
        return materialize(
            map_files(
                plan_file_splits(lookup(files, copy_specs, ["table_name"], "inner")),
                _copy_split,
                _COPY_RESULT_SCHEMA,
            )
        )


def _merge_fields(old: Column, new: Column) -> Column:
    """Return the `old` fields, if any, followed by the fields that appear only in `new`."""
    added = F.filter(
        new, lambda field: ~array_contains(old.column_key, field.column_key)
    )
    return coalesce(concat(old, added), new)


def _with_copy_results(plan: DataFrame, copy_results: DataFrame) -> DataFrame:
    """Return each planned table's outcome and its `target` state after the load."""
    column_stats = copy_results.groupBy("table_name", "column_key").agg(
        F.sum("rows").alias("rows"),
        F.max("greatest").alias("greatest"),
        F.min("error").alias("error"),
    )
    max_values = collect_list(
        when(isnotnull("column_key"), struct("column_key", "greatest"))
    )
    table_stats = column_stats.groupBy("table_name").agg(
        F.sum("rows").alias("rows"),
        map_from_entries(max_values).alias("greatest"),
        F.min("error").alias("copy_error"),
    )
    merged_max_values = map_zip_with(
        "kept.greatest", "greatest", lambda _, old, new: greatest(old, new)
    )
    updated_target = struct(
        array_append(coalesce("kept.folders", array()), col("folder")),
        "fields",
        zeroifnull("kept.rows") + col("rows"),
        coalesce(merged_max_values, "greatest"),
    )
    is_loaded = isnull("error")
    return (
        plan.join(table_stats, "table_name", "left")
        .withColumn("error", coalesce("error", "copy_error"))
        .withColumn(
            "target",
            when(is_loaded, updated_target.cast(_TARGET_TYPE)).otherwise(col("target")),
        )
        .select(
            "table_name",
            "target",
            when(is_loaded, "SUCCESS").otherwise("FAILED").alias("status"),
            when(is_loaded, col("rows")).otherwise(0).alias("rows_written"),
            zeroifnull("target.rows").alias("target_rows"),
            when(
                col("is_incremental"),
                try_element_at("target.greatest", "watermark_key"),
            ).alias("watermark"),
            "error",
        )
    )


def _copy_split(split: File) -> Iterator[dict]:
    """Write a split's selected rows, yielding row counts and the maximum of each date or timestamp column.

    The output is renamed from a temporary path only once complete. Its name is deterministic, so retries are idempotent.
    """
    fs, folder = resolve_filesystem(split["folder"])
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        reader = ColumnarSplit(split)
        index_by_name = {
            name.lower(): i
            for i, name in reversed(list(enumerate(reader.schema.names)))
        }
        names = [name for name in split["names"] if name.lower() in index_by_name]
        indices = [index_by_name[name.lower()] for name in names]
        arrow_types = [
            to_arrow_type(to_spark_type(reader.schema.types[i]), timestamp_utc=False)
            for i in indices
        ]
        schema = pa.schema(zip(names, arrow_types))
        fs.create_dir(folder)
        with pq.ParquetWriter(temp_path, schema, filesystem=fs) as writer:
            for group in _iter_row_groups(reader):
                rows = _filter_after_watermark(
                    group.select(indices)
                    .rename_columns(names)
                    .cast(schema, safe=False),
                    split,
                )
                writer.write_table(rows)
                yield {"rows": len(rows)}
                for field, column in zip(schema, rows.columns):
                    if to_sql_type(field.type) in WATERMARK_TYPES:
                        yield {
                            "column_key": field.name.lower(),
                            "greatest": pc.max(_to_timestamp(column)).value,
                        }
        name = hashlib.sha224(split["file_path"].encode()).hexdigest()
        fs.move(temp_path, f"{folder}/{name}-{split['split_no']}.parquet")
    except Exception as error:
        yield {"error": format_file_error(split, error)}


def _iter_row_groups(reader: ColumnarSplit) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in reader.batches():
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    yield pa.Table.from_batches(buffer, reader.schema)


def _filter_after_watermark(rows: pa.Table, split: File) -> pa.Table:
    if split["watermark_key"] is None:
        return rows
    column = next(
        (
            rows[name]
            for name in rows.column_names
            if name.lower() == split["watermark_key"]
        ),
        None,
    )
    if column is None:
        return rows.slice(0, 0)
    return rows.filter(
        pc.greater(
            _to_timestamp(column), pa.scalar(split["watermark"], pa.timestamp("us"))
        )
    )


def _to_timestamp(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return column.cast(pa.timestamp("us"))
