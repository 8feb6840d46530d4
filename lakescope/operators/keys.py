"""Detect candidate primary keys and watermark columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from lakescope.functions.times import seconds_between
from lakescope.functions.values import value_text
from lakescope.operators.joins import lookup
from lakescope.operators.ordered import OrderedGroups, max_before
from lakescope.operators.profile import Columns, exact_profile, profile_nulls
from lakescope.session import materialize

MAX_KEY_COLUMNS = 3
SAMPLE_CELLS = 40_000
SCREENING_ROWS = 20_000

_LONG_TEXT_THRESHOLD = 64

# A subset of a table's columns, identified by index.
ColumnSet = tuple[int, ...]


class _KeyScreeningSample:
    """A bounded sample of a table's cells, enough to reveal a null or a duplicate in most columns.

    Column sets it rejects cannot be keys. The rest must be validated against the full table.
    """

    def __init__(self, columns: Columns, max_cells: int):
        strings_df = columns.rows.select(
            array(*columns.each(value_text)).alias("texts")
        )
        shortened = expr(
            f"transform(texts, text -> if(length(text) < {_LONG_TEXT_THRESHOLD}, text, sha2(text, 256)))"
        )
        self._rows = [
            row
            for (row,) in strings_df.select(shortened).take(
                max_cells // len(columns.names)
            )
        ]

    def refutes(self, column_set: ColumnSet) -> bool:
        return self.has_null(column_set) or len(
            set(map(itemgetter(*column_set), self._rows))
        ) < len(self._rows)

    def has_null(self, column_set: ColumnSet) -> bool:
        return any(None in map(itemgetter(index), self._rows) for index in column_set)


def key_verdicts(table: DataFrame, glance_cells: int = SAMPLE_CELLS) -> DataFrame:
    """Classify each column as `has_nulls`, `has_repeats` or `candidate`. An empty table yields no rows.

    Each column is fully scanned once. Only columns that pass the sample check have their values shuffled.
    """
    columns = Columns(table)
    sample = _KeyScreeningSample(columns, glance_cells)
    rejected = [i for i in range(len(columns.names)) if sample.refutes((i,))]
    candidates = [i for i in range(len(columns.names)) if i not in rejected]
    profiles = []
    if candidates:
        profiles.append(exact_profile(columns.only(candidates)))
    if rejected:
        profiles.append(
            profile_nulls(columns.only(rejected)).withColumn(
                "likely_pk_candidate", lit(False)
            )
        )
    verdict = when(col("null_count") > 0, "has_nulls").when(
        col("likely_pk_candidate"), "candidate"
    )
    output_cols = [
        "column_name",
        "row_count",
        "null_count",
        verdict.otherwise("has_repeats").alias("verdict"),
    ]
    return reduce(
        DataFrame.union, [profile.select(output_cols) for profile in profiles]
    )


def minimal_keys(
    table: DataFrame,
    max_columns: int = MAX_KEY_COLUMNS,
    glance_cells: int = SAMPLE_CELLS,
    screened_rows: int = SCREENING_ROWS,
) -> DataFrame:
    """Find all minimal sets of atomic, non-null columns that uniquely identify each row.

    Candidates go through increasingly expensive checks, each of which rejects only on an actual duplicate: a small
    driver-side sample, a hash sample of about `screened_rows` values from across the table, and a full shuffle.
    """
    columns = Columns(table)
    sample = _KeyScreeningSample(columns, glance_cells)
    atomic_indices = [
        i
        for i, dtype in enumerate(columns.kinds)
        if isinstance(dtype, AtomicType) and not sample.has_null((i,))
    ]
    row_count, *non_null_counts = columns.rows.agg(
        F.count("*"), *[F.count(columns.slots[i]) for i in atomic_indices]
    ).first()
    non_null_indices = [
        i for i, count in zip(atomic_indices, non_null_counts) if count == row_count > 0
    ]

    keys: list[ColumnSet] = []
    for size in range(1, max_columns + 1):
        candidates = [
            column_set
            for column_set in combinations(non_null_indices, size)
            if not any(set(key) <= set(column_set) for key in keys)
            and not sample.refutes(column_set)
        ]
        if len(candidates) > 2 and row_count > 10 * screened_rows:
            candidates = _filter_unique_column_sets(
                columns, candidates, screened_rows / row_count
            )
        keys += _filter_unique_column_sets(columns, candidates) if candidates else []

    key_records = [
        {
            "key_columns": ",".join(sorted(columns.names[i] for i in key)),
            "column_count": len(key),
        }
        for key in keys
    ]
    key_array = from_json(
        lit(json.dumps(key_records)),
        "array<struct<key_columns:string,column_count:int>>",
    )
    row_count_col = lit(row_count).cast("bigint").alias("row_count")
    return table.sparkSession.range(1, numPartitions=1).select(
        inline(key_array), row_count_col
    )


def _filter_unique_column_sets(
    columns: Columns, column_sets: Sequence[ColumnSet], fraction: float = 1.0
) -> list[ColumnSet]:
    """Return the column sets with no duplicates in the given `fraction` of their values, checking all in one job.

    Sampling is hash-based, so duplicate values are always included or excluded together.
    """
    used_indices = sorted({i for column_set in column_sets for i in column_set})
    string_values = array(
        *[value_text(col(columns.slots[i]), columns.kinds[i]) for i in used_indices]
    )
    hashes = expr(
        f"array({', '.join(f'hash({i}, texts[{i}])' for i in range(len(used_indices)))})"
    )
    set_positions = from_json(
        lit(
            json.dumps(
                [
                    [used_indices.index(i) for i in column_set]
                    for column_set in column_sets
                ]
            )
        ),
        "array<array<int>>",
    )
    positions = [get("members", i) for i in range(max(map(len, column_sets)))]
    df = columns.rows.select(string_values.alias("texts")).withColumn("hashes", hashes)
    df = df.select("*", posexplode(set_positions).alias("set", "members"))
    if fraction < 1:
        hash_sum = sum(
            zeroifnull(get("hashes", pos)).cast("bigint") for pos in positions
        )
        df = df.filter(hash_sum.bitwiseAND(2**32 - 1) <= int(fraction * 2**32))
    value_counts = df.groupBy("set", *[get("texts", pos) for pos in positions]).count()
    non_unique_ids = set(
        value_counts.filter(col("count") > 1).agg(collect_set("set")).first()[0]
    )
    return [
        column_set
        for set_id, column_set in enumerate(column_sets)
        if set_id not in non_unique_ids
    ]


def find_watermark_misses(
    table: DataFrame, delivery_col: str, candidates: Sequence[str]
) -> DataFrame:
    """For each candidate watermark column, count the rows missed by loading only values above the watermark.

    Rows with the same `delivery_col` value arrive as one batch; the watermark is the maximum over earlier batches.
    """
    columns = Columns(table)
    aliases = [f"time_{i}" for i in range(len(candidates))]
    timestamps_df = columns.rows.select(
        columns.slot(delivery_col).alias("delivery"),
        *[
            columns.slot(name).cast("timestamp_ntz").alias(alias)
            for name, alias in zip(candidates, aliases)
        ],
    )
    batches = materialize(
        timestamps_df.groupBy("delivery").agg(
            *[F.max(alias).alias(alias) for alias in aliases]
        )
    )
    watermark_funcs = {f"{alias}_mark": max_before(alias) for alias in aliases}
    watermarks = (
        OrderedGroups(batches, [], ["delivery"])
        .annotate(batches, **watermark_funcs)
        .select("delivery", *watermark_funcs)
    )

    def build_miss_stats(name: str, alias: str) -> Column:
        value = col(alias)
        watermark = col(f"{alias}_mark")
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value <= watermark).alias("missed_rows"),
            F.max(when(value <= watermark, seconds_between(value, watermark))).alias(
                "max_lag_sec"
            ),
        )

    return (
        lookup(timestamps_df, watermarks, ["delivery"])
        .agg(array(*map(build_miss_stats, candidates, aliases)).alias("verdicts"))
        .select(inline("verdicts"))
        .withColumn("is_safe", col("null_count") + col("missed_rows") == 0)
    )
