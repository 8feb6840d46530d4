"""Joins, top-N selection and aggregations that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    greatest,
    isnull,
    lit,
    row_number,
    xxhash64,
)

# A task that chains several aggregations and sorts gets a third of a shuffle partition to avoid needing extra memory.
TASKS_PER_PARTITION = 3
MIN_TASK_ROWS = 10_000
# Tasks are balanced only if each holds many keys.
MIN_KEYS_PER_TASK = 16


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
    is not the case for a table just grouped by the same keys. Adding the key hash to the join condition gives
    each side its own shuffle, and the sort a numeric prefix to compare first. Broadcasting is left to Spark's
    size estimates.
    """
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    schema = rows.schema
    lookup_df = table.select(
        *[
            col(key).cast(schema[key].dataType.simpleString()).alias(alias)
            for key, alias in key_aliases.items()
        ],
        *[name for name in table.columns if name not in key_aliases],
    )
    join_conditions = [xxhash64(*key_aliases) == xxhash64(*key_aliases.values())]
    join_conditions += [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `_rank`.

    Spark also applies rank limits of up to 1000 before the shuffle, so each key shuffles at most `n` rows per
    input partition, regardless of its row count.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn("_rank", row_number().over(window)).filter(col("_rank") <= n)


def sorted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)` efficiently for very long keys, such as a file's packed column names.

    Spark uses sort-based aggregation for string min and max; the key hash gives that sort a cheap numeric prefix.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def apply_with_skew_handling(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `rows` with a single shuffle. Each of its steps must group by at least `keys`.

    Rows with hot keys are read separately and shuffled at each step of `transform`, so they do not overload one
    task. Detecting them triggers a key count, which collects at most `MIN_KEYS_PER_TASK` hashes per task.
    """
    max_tasks = TASKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64(*keys)
    # The hash is never null, so a null hash identifies the rollup's grand total.
    key_counts = rows.select(key_hash.alias("hash")).rollup("hash").count()
    rows_per_task = greatest(
        key_counts.agg(F.max("count")).scalar() / max_tasks, lit(MIN_TASK_ROWS)
    )
    hot_keys = dict(
        key_counts.filter(
            isnull("hash") | (col("count") > rows_per_task / MIN_KEYS_PER_TASK)
        ).collect()
    )
    total_rows = hot_keys.pop(None, 0)

    is_hot = key_hash.isin(list(hot_keys))
    unskewed_df = rows.filter(~is_hot).repartition(
        min(total_rows // MIN_TASK_ROWS + 1, max_tasks), *keys
    )
    return (
        transform(unskewed_df).unionByName(transform(rows.filter(is_hot)))
        if hot_keys
        else transform(unskewed_df)
    )
