import random
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lakescope.operators import ordered
from lakescope.operators.numbering import assign_sequential_ids
from lakescope.plans import catalog
from tests.helpers import assert_same_rows, make_df, group_rows


def greatest(values):
    return max((value for value in values if value is not None), default=None)


@pytest.mark.parametrize("keys", [["key"], []], ids=["groups", "whole table"])
def test_window_measures_are_correct_across_slice_boundaries(spark, tiny_slices, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"k{i % 40}"]),
            i,
            rng.choice([None, rng.randrange(999)]),
        )
        for i in range(400)
    ]
    df = make_df(spark, "key string, at int, value int", rng.sample(rows, len(rows)))
    groups = ordered.OrderedGroups(df, keys, ["at"])
    measures = {
        "place": ordered.position(),
        "total": ordered.running_sum("at"),
        "record": ordered.max_before("value"),
        "top": ordered.group_max("value"),
        "before": ordered.lag_value("value"),
        "after": ordered.lead_value("value"),
    }
    result = groups.annotate(
        groups.annotate(df, **measures), recent=ordered.trailing("at", 12)
    )

    expected = []
    for group in group_rows(rows, lambda row: row[: len(keys)]).values():
        _, sort_keys, values = zip(*group)
        padded = [None, *values, None]
        for i, (sort_key, total) in enumerate(zip(sort_keys, accumulate(sort_keys))):
            maxima = greatest(values[:i]), greatest(values)
            expected.append(
                (
                    sort_key,
                    i + 1,
                    total,
                    *maxima,
                    padded[i],
                    padded[i + 2],
                    sort_keys[max(i - 12, 0) : i],
                )
            )
    assert_same_rows(result.select("at", *measures, "recent"), expected)


def test_skewed_group_is_split_even_when_timestamps_tie(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    constant_ts = lit(datetime(2025, 1, 1, microsecond=123_456).isoformat()).cast(
        "timestamp_ntz"
    )
    df = spark.range(300_000).select("id", key.alias("key"), constant_ts.alias("at"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MAX_SLICE_ROWS", 10_000)
        numbered = ordered.OrderedGroups(df, ["key"], ["at", "id"]).annotate(
            df, place=ordered.position()
        )
    window_stats = numbered.groupBy("_slice", "key").agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    )
    max_window_rows, max_row_number = window_stats.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_window_rows < 25_000 and max_row_number == 100_000


def test_sequential_ids_have_no_gaps_with_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id % 7 = 0 and id not between 200 and 500 and id < 890"
    )
    numbered, assigned_ids = assign_sequential_ids(df, "number", after=40)
    count = len(assigned_ids)
    assert count == df.count()
    assert sorted(row.number for row in numbered.collect()) == list(
        range(41, 41 + count)
    )
