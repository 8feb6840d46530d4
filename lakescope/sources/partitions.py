"""Parse and profile partition columns from Hive-style `key=value` directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_and,
    coalesce,
    col,
    count_distinct,
    instr,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from lakescope.functions.evaluation import once
from lakescope.operators.joins import lookup
from lakescope.sources.delimited import fitting_types, preferred_type

# The sentinel for null partition values, and the candidate types for other values, in order of preference.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
PARTITION_TYPES = ("int", "bigint", "double", "date")


def partitions(dir_names: Column) -> Column:
    """Parse each directory name into a lowercase `key` and URL-decoded `value`, keeping the innermost per key."""

    def parse_partition(dir_name: Column) -> Column:
        raw_value = substr(dir_name, instr(dir_name, "=") + 1)
        # Unlike in form encoding, "+" is literal, as is any "%" that does not start a valid escape sequence.
        escaped = replace(
            regexp_replace(raw_value, r"%(?!\p{XDigit}{2})", "%25"),
            lit("+"),
            lit("%2B"),
        )
        value = when(raw_value != NULL_PARTITION_VALUE, url_decode(escaped))
        return struct(
            lower(substring_index(dir_name, "=", 1)).alias("key"), value.alias("value")
        )

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda e, i: ~array_contains(
                F.slice(entries.key, i + 2, size(entries)), e.key
            ),
        )

    return once(transform(dir_names, parse_partition), deduplicate_keys)


def profile_partition_columns(files_df: DataFrame) -> DataFrame:
    """Compute the inferred type and exact counts per `table_name` and `column_key` from `partitions` and `row_count`.

    Values are compared as the inferred type, so `01` and `1` are equal. No files are opened.
    """
    group_keys = ["table_name", "column_key"]
    values_df = (
        files_df.select(
            "table_name", "row_count", posexplode("partitions").alias("level", "entry")
        )
        .groupBy("table_name", col("entry.key").alias("column_key"), "entry.value")
        .agg(F.min("level").alias("level"), F.sum("row_count").alias("rows"))
    )
    type_mask = coalesce(
        bit_and(when(isnotnull("value"), fitting_types("value"))), lit(-1)
    )
    inferred_type = preferred_type(type_mask, PARTITION_TYPES).alias("type")
    types_df = values_df.groupBy(group_keys).agg(
        F.min("level").alias("level"), inferred_type
    )
    normalized_value = (
        when(
            col("type").isin("int", "bigint"),
            col("value").try_cast("bigint").cast("string"),
        )
        .when(
            col("type") == "double",
            (col("value").try_cast("double") + 0.0).cast("string"),
        )
        .otherwise(col("value"))
    )
    counts_df = (
        lookup(
            values_df.filter(isnotnull("value") & (col("rows") > 0)).drop("level"),
            types_df,
            group_keys,
        )
        .groupBy(group_keys)
        .agg(
            F.sum("rows").alias("filled"),
            count_distinct(normalized_value).alias("distinct_count"),
        )
    )
    return types_df.join(counts_df, group_keys, "left")
