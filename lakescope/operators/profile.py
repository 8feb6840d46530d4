"""Column profiling for tables with arbitrary column names and types."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.types import DataType, StringType

from lakescope.functions.numbers import (
    exact,
    percent,
    rounded_percent,
    format_thousands,
)
from lakescope.functions.values import comparable, value_hash
from lakescope.operators.numbering import assign_sequential_ids
from lakescope.session import run_concurrently

DEFAULT_ROW_CAP = 1_000_000
DRIFT_DAYS = 7
DRIFT_THRESHOLD_POINTS = 20

Encoded = TypeVar("Encoded")


class Columns:
    """Aliases a table's columns by position so that dots, backticks and duplicate names are handled safely."""

    def __init__(self, table: DataFrame):
        self.names = table.columns
        self.kinds = [field.dataType for field in table.schema]
        self.slots = [f"_c{i}" for i in range(len(self.names))]
        self.rows = table.toDF(*self.slots)

    def slot(self, name: str) -> Column:
        """Return the aliased column in `rows` for an original column name."""
        return col(self.slots[self.names.index(name)])

    def each(self, encode: Callable[[Column, DataType], Encoded]) -> list[Encoded]:
        """Apply `encode(column, data_type)` to every column."""
        return [
            encode(col(alias), data_type)
            for alias, data_type in zip(self.slots, self.kinds)
        ]

    def only(self, indexes: Sequence[int]) -> DataFrame:
        """Select columns by index and restore their original names."""
        return self.rows.select(*[self.slots[i] for i in indexes]).toDF(
            *[self.names[i] for i in indexes]
        )

    def array_of(self, template: str) -> Column:
        """Build an array by applying a SQL template to every column, with `{}` as the column placeholder."""
        return expr(
            f"array({', '.join(template.format(alias) for alias in self.slots)})"
        )

    def null_counts(self) -> list[Column]:
        """Return aggregate expressions for `row_count` and a `null_count` array with one element per column."""
        return [
            F.count("*").alias("row_count"),
            self.array_of("count(*) - count({})").alias("null_count"),
        ]

    def name_at(self, index: Column | str) -> Column:
        """Return the original name at a zero-based index as `column_name`."""
        return get(lit(self.names), index).alias("column_name")

    def per_column(self, totals: DataFrame, *array_cols: str) -> DataFrame:
        """Explode arrays of per-column metrics into one row per column, adding `column_name`."""
        other_cols = [name for name in totals.columns if name not in array_cols]
        return totals.select(
            *other_cols, posexplode(arrays_zip(*array_cols)).alias("_index", "_entry")
        ).select(
            *other_cols,
            self.name_at("_index"),
            *[col("_entry")[name].alias(name) for name in array_cols],
        )


def with_null_pct(profile: DataFrame) -> DataFrame:
    """Add `null_pct`: `null_count` as a percentage of `row_count`, rounded to two decimals."""
    return profile.withColumn(
        "null_pct", rounded_percent("null_count", "row_count").cast("double")
    )


def profile_tables(
    spark: SparkSession, names: Sequence[str], profile_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Build table profiles concurrently and union them, with `table_name` as the first column."""
    profiles = run_concurrently(spark, *[partial(profile_fn, name) for name in names])
    labelled = [
        profile.select(lit(name).alias("table_name"), "*")
        for name, profile in zip(names, profiles)
    ]
    return reduce(DataFrame.unionByName, labelled)


def profile_nulls(table: DataFrame) -> DataFrame:
    """Count rows and nulls for every column in a single pass. Returns no rows for an empty table."""
    columns = Columns(table)
    totals = columns.rows.agg(*columns.null_counts()).filter(col("row_count") > 0)
    return with_null_pct(
        columns.per_column(totals, "null_count").select(
            "column_name", "row_count", "null_count"
        )
    )


def _value_counts(columns: Columns) -> DataFrame:
    """Return (index, is_null, count) for each distinct value of each column.

    Columns with the same comparable type are aggregated together, and each aggregation reads only its own columns.
    This keeps numbers numeric and needs at most five aggregations regardless of table width.
    """
    structs_by_type: dict[str, list[Column]] = defaultdict(list)
    for index, (value_type, value) in enumerate(columns.each(comparable)):
        structs_by_type[value_type].append(
            struct(lit(index).alias("index"), value.alias("value"))
        )
    counts = [
        columns.rows.select(inline(array(*structs)))
        .groupBy("index", "value")
        .count()
        .select("index", isnull("value").alias("is_null"), "count")
        for structs in structs_by_type.values()
    ]
    return reduce(DataFrame.union, counts)


def exact_profile(table: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts and flag primary key candidates. Returns no rows for an empty table.

    Values are shuffled by (column, value) after partial aggregation, so neither a hot value nor a high-cardinality
    column causes skew. Materialize the input first if it is expensive to compute.
    """
    columns = Columns(table)
    column_stats = (
        _value_counts(columns)
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count")).otherwise(0)).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    return with_null_pct(column_stats).select(
        columns.name_at("index"),
        (col("index") + 1).alias("position"),
        "row_count",
        "null_count",
        "null_pct",
        "distinct_count",
        (col("distinct_count") == col("row_count")).alias("likely_pk_candidate"),
    )


def build_hll_sketches(
    table: DataFrame, group_by: Callable[[Columns], Sequence[Column]] = lambda _: ()
) -> DataFrame:
    """Compute row and null counts and a mergeable HyperLogLog `sketch` (4 KB, 1.6% error) per column and group."""
    columns = Columns(table)
    hashes = [
        hash_col.alias(alias)
        for hash_col, alias in zip(columns.each(value_hash), columns.slots)
    ]
    hashed = columns.rows.select(*group_by(columns), *hashes)
    totals = hashed.groupBy(hashed.columns[: -len(hashes)]).agg(
        *columns.null_counts(), columns.array_of("hll_sketch_agg({})").alias("sketch")
    )
    return columns.per_column(
        totals.filter(col("row_count") > 0), "null_count", "sketch"
    )


def distinct_estimate() -> Column:
    """Estimate the distinct count from `sketch`, capped at the number of non-null values."""
    non_null_count = col("row_count") - col("null_count")
    return least(hll_sketch_estimate("sketch"), non_null_count).alias("distinct_count")


def approximate_profile(table: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column in one pass, shuffling only sketches."""
    return with_null_pct(build_hll_sketches(table)).select(
        "column_name", "row_count", "null_count", "null_pct", distinct_estimate()
    )


def profile_sample(
    table: DataFrame, row_cap: int = DEFAULT_ROW_CAP, seed: int = 0
) -> DataFrame:
    """Compute the exact profile of a random sample of up to `row_cap` rows. A cap of 0 returns no rows."""
    total_rows = table.count() if row_cap > 0 else 0
    if total_rows > row_cap:
        table = _sample_exact_rows(table, row_cap, total_rows, seed)
    profile = exact_profile(table).withColumn("is_sampled", lit(total_rows > row_cap))
    return profile.filter(lit(row_cap > 0))


def _sample_exact_rows(
    table: DataFrame, count: int, total: int, seed: int
) -> DataFrame:
    """Materialize exactly `count` rows. Unlike `limit`, oversampling and trimming by row number runs in parallel."""
    columns = Columns(table)
    margin = 4 * math.sqrt(count) + 8
    while True:
        sampled, ids = assign_sequential_ids(
            columns.rows.sample(min(1.0, (count + margin) / total), seed), "_row_no"
        )
        if len(ids) >= count or count + margin >= total:
            return (
                sampled.filter(col("_row_no") <= count)
                .drop("_row_no")
                .toDF(*columns.names)
            )
        margin *= 2


def format_profile(profile: DataFrame) -> DataFrame:
    """Add formatted text columns to a profile for display in reports."""
    return profile.withColumns(
        {
            "row_count_text": format_thousands("row_count"),
            "null_pct_text": concat(
                rounded_percent("null_count", "row_count", 1).cast("string"), lit("%")
            ),
            "distinct_text": format_thousands("distinct_count"),
            "pk_flag": when(col("likely_pk_candidate"), "YES").otherwise(""),
        }
    )


def find_frequent_values(table: DataFrame, support: float = 0.01) -> DataFrame:
    """Return every string value with a relative frequency of at least `support`, and none below half of that.

    Makes a single pass with one frequent-items sketch per column. The frequency error is at most a tenth of
    `support`, and the sketch size is independent of column cardinality.
    """
    columns = Columns(table)
    string_indexes = [
        i
        for i, data_type in enumerate(columns.kinds)
        if isinstance(data_type, StringType)
    ]
    k = math.ceil(2 / support)
    max_tracked = math.ceil(35 / support)
    top_k_sql = ", ".join(
        f"struct({i}, approx_top_k({columns.slots[i]}, {k}, {max_tracked}))"
        for i in string_indexes
    )
    schema = "array<struct<index:int,top:array<struct<column_value:string,approx_rows:bigint>>>>"
    return (
        columns.rows.agg(
            F.count("*").alias("row_count"),
            expr(f"array({top_k_sql})").cast(schema).alias("tops"),
        )
        .select("row_count", inline("tops"))
        .select(columns.name_at("index"), inline("top"), "row_count")
        .filter(
            col("column_value").isNotNull()
            & (col("approx_rows") >= 0.75 * support * col("row_count"))
        )
    )


def detect_null_drift(
    table: DataFrame,
    date_col: str,
    lookback_days: int = DRIFT_DAYS,
    threshold: int = DRIFT_THRESHOLD_POINTS,
) -> DataFrame:
    """Compare daily null rates with the prior `lookback_days`, setting `is_jump` past `threshold` percentage points."""
    columns = Columns(table)
    dated_rows = columns.rows.filter(columns.slot(date_col).isNotNull())
    daily_counts = dated_rows.groupBy(columns.slot(date_col).alias("_day")).agg(
        *columns.null_counts()
    )
    # Each window partition holds only one row per calendar day.
    prior_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date("_day"))
        .rangeBetween(-lookback_days, -1)
    )
    rows = exact("row_count")
    nulls = exact("null_count")
    prior_rows = exact("prior_rows")
    prior_nulls = exact("prior_nulls")
    is_jump = (
        F.abs(nulls * prior_rows - prior_nulls * rows) * 100
        > rows * prior_rows * threshold
    )
    return (
        columns.per_column(daily_counts, "null_count")
        .filter(col("column_name") != date_col)
        .withColumn("prior_rows", F.sum("row_count").over(prior_window))
        .withColumn("prior_nulls", F.sum("null_count").over(prior_window))
        .select(
            col("_day").alias(date_col),
            "column_name",
            "row_count",
            "null_count",
            percent("null_count", "row_count").alias("null_pct"),
            percent("prior_nulls", "prior_rows").alias("prior_null_pct"),
            coalesce(is_jump, lit(False)).alias("is_jump"),
        )
    )


def month_of(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month").alias("load_month")


def build_monthly_sketches(table: DataFrame, timestamp_col: str) -> DataFrame:
    """Build HyperLogLog sketches per column and `load_month`."""
    return build_hll_sketches(
        table, lambda columns: [month_of(columns.slot(timestamp_col))]
    )


def build_cumulative_profile(monthly_sketches: DataFrame) -> DataFrame:
    """Compute the cumulative profile up to each month using only the monthly sketches."""
    cumulative_window = Window.partitionBy("column_name").orderBy("load_month")
    totals = monthly_sketches.select(
        "load_month",
        "column_name",
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        F.sum("null_count").over(cumulative_window).alias("null_count"),
        hll_union_agg("sketch").over(cumulative_window).alias("sketch"),
    )
    return totals.select(
        "load_month", "column_name", "row_count", "null_count", distinct_estimate()
    )
