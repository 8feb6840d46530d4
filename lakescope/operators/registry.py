"""The table registry, which holds one load configuration entry per table.

Its settings are descriptive metadata for users and for loaders such as `jobs.registry_load`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    repeat,
    size,
    transform,
    when,
    zeroifnull,
)

from lakescope.operators.joins import top_n_per_key

# Default value and data type of each setting, used until a new entry is configured.
DEFAULTS = {
    "primary_keys": ([], "array<string>"),
    "watermark_column": (None, "string"),
    "load_type": ("full_snapshot", "string"),
    "partition_columns": ([], "array<string>"),
    "z_order_columns": ([], "array<string>"),
    "schema_version": (1, "int"),
    "schema_enforcement_mode": ("additive", "string"),
    "enabled": (True, "boolean"),
    "priority": (1, "int"),
    "owner": ("", "string"),
    "sla_minutes": (60, "int"),
}

_COLUMN_SETTINGS = [
    "primary_keys",
    "watermark_column",
    "partition_columns",
    "z_order_columns",
]
# Supported watermark types, and the nested types that cannot be used as key, partition or clustering columns.
_WATERMARK_TYPES = ("date", "timestamp", "int", "bigint")
_NESTED_TYPE_PATTERN = r"\A(array|map|struct)<"


def _default(setting: str) -> Column:
    value, data_type = DEFAULTS[setting]
    return lit(value).cast(data_type).alias(setting)


def build_template_entries(
    tables: DataFrame, base_path: str, source_system: str
) -> DataFrame:
    """Build an entry with default settings and the merged schema for each table discovered without errors."""
    settings = [
        col(setting) if setting == "partition_columns" else _default(setting)
        for setting in DEFAULTS
    ]
    file_glob = concat(
        repeat(lit("/*=*"), size("partition_columns")), lit("/*.parquet")
    )
    rule_set = concat("table_name", lit(".json")).alias("dq_rule_set")
    settings.insert(list(DEFAULTS).index("enabled"), rule_set)
    return tables.filter(col("error").isNull()).select(
        "table_name",
        lit(source_system).alias("source_system"),
        concat(lit(f"{base_path.rstrip('/')}/"), "table_name", file_glob).alias(
            "source_path_pattern"
        ),
        *settings,
        transform("fields", lambda field: field.dropFields("column_key")).alias(
            "inferred_schema"
        ),
    )


def get_latest_settings(settings: DataFrame) -> DataFrame:
    """Return the latest user-defined entry (highest `entry_no`) for each non-null table name."""
    named_entries = settings.filter(col("table_name").isNotNull())
    return top_n_per_key(named_entries, ["table_name"], [desc("entry_no")]).drop(
        "_rank", "entry_no"
    )


def refresh_entries(feed: DataFrame, settings: DataFrame) -> DataFrame:
    """Merge the feed's tables with user settings, fill nulls with defaults and mark each `new`, `kept` or `gone`."""
    file_counts = (
        feed.filter("is_data").groupBy("table_name").agg(count("*").alias("file_count"))
    )
    latest_settings = get_latest_settings(settings).withColumn("is_listed", lit(True))
    state = when(col("is_listed").isNull(), "new").when(
        col("file_count").isNull(), "gone"
    )
    return file_counts.join(latest_settings, "table_name", "full").select(
        "table_name",
        state.otherwise("kept").alias("registry_state"),
        zeroifnull("file_count").alias("file_count"),
        *[
            coalesce(name, _default(name)).alias(name)
            for name in settings.columns
            if name in DEFAULTS
        ],
    )


def validate_settings(tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Return mismatches between the latest user settings and the merged schemas of the error-free `tables`.

    A `problem` is `unknown_column`, `unsuitable_type`, or `missing` for an incremental load without a watermark.
    """
    needs_watermark = isnotnull("watermark_column") | col("load_type").startswith(
        "incremental"
    )
    column_refs = (
        get_latest_settings(settings)
        .withColumn(
            "watermark_column", when(needs_watermark, array("watermark_column"))
        )
        .unpivot("table_name", _COLUMN_SETTINGS, "setting", "names")
        .select(
            "table_name",
            "setting",
            explode(array_distinct("names")).alias("column_name"),
        )
    )
    dtype = get(
        F.filter("fields", lambda field: field.column_key == lower("column_name")), 0
    )["type"]
    is_watermark = col("setting") == "watermark_column"
    is_unsuitable = when(is_watermark, ~dtype.isin(*_WATERMARK_TYPES)).otherwise(
        dtype.rlike(_NESTED_TYPE_PATTERN)
    )
    problem = (
        when(is_watermark & isnull("column_name"), "missing")
        .when(dtype.isNull(), "unknown_column")
        .when(is_unsuitable, "unsuitable_type")
    )
    return (
        column_refs.join(tables.filter(isnull("error")), "table_name")
        .select(
            *column_refs.columns, dtype.alias("column_type"), problem.alias("problem")
        )
        .dropna(subset="problem")
    )
