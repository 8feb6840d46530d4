import json
from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from lakescope.functions import numbers, paths, schemas, times
from tests.brute_force import fingerprint
from tests.helpers import evaluate

# Each Hypothesis example is a batch of cases evaluated in a single Spark job.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
longs = st.integers(-(2**63), 2**63 - 1)


def cases(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def divide_half_even(dividend, divisor, step="0.01"):
    with localcontext(prec=60):
        return (Decimal(dividend) / divisor).quantize(Decimal(step), ROUND_HALF_EVEN)


@few_examples
@example(
    [
        (1, 32),
        (3, 32),
        (1, 800),
        (1, 20_000),
        (3, 20_000),
        (0, 5),
        (2**40, 2**45),
        (2**57 + 1, 2**62),
    ]
)
@example(
    [(count, total) for total in (800, 4000, 20_000) for count in range(0, total, 7)]
)
@given(cases(st.tuples(st.integers(0, 2**63 - 1), st.integers(1, 2**63 - 1))))
def test_percentages_round_half_to_even(spark, ratios):
    actual = evaluate(
        spark,
        "part bigint, whole bigint",
        ratios,
        numbers.rounded_percent("part", "whole"),
    )
    assert actual == [divide_half_even(100 * count, total) for count, total in ratios]


def test_percentage_is_null_for_zero_denominator(spark):
    expr = struct(
        numbers.rounded_percent("part", "whole").alias("a"),
        numbers.percent("part", "whole").alias("b"),
    )
    assert evaluate(spark, "part bigint, whole bigint", [(0, 0)], expr) == [
        {"a": None, "b": None}
    ]


@few_examples
@example(
    [
        0,
        1023,
        1024,
        1152,
        1408,
        -2048,
        1048575,
        1024**5 - 1,
        1024**5,
        1024**6,
        -(2**63),
        2**63 - 1,
    ]
)
@given(cases(longs))
def test_formats_human_readable_sizes(spark, sizes):
    exponents = [min(max(abs(size).bit_length() - 1, 0) // 10, 5) for size in sizes]
    expected = [
        f"{divide_half_even(size, 1024**exp)} {numbers.SIZE_UNITS[exp]}"
        for size, exp in zip(sizes, exponents)
    ]
    assert (
        evaluate(spark, "size bigint", zip(sizes), numbers.format_size("size"))
        == expected
    )


def test_extracts_path_components(spark):
    expected = {
        "a/b/c.CSV": ["a/b", "c.CSV", ".csv", "csv"],
        "a.b\\noext": ["a.b", "noext", "", None],
        ".keep": ["", ".keep", ".keep", None],
        "/x.csv.gz": ["", "x.csv.gz", ".gz", None],
        "größe/a.": ["größe", "a.", ".", None],
        "a//b.json ": ["a/", "b.json ", ".json ", None],
        "line\nbreak/": ["line\nbreak", "", "", None],
        "": ["", "", "", None],
    }
    extension = paths.file_extension(paths.file_name("path"))
    parts = array(
        paths.parent_folder("path"),
        paths.file_name("path"),
        extension,
        paths.format_label(extension),
    )
    assert evaluate(spark, "path string", zip(expected), parts) == list(
        expected.values()
    )


@few_examples
@example(
    [
        [],
        ["b", "a"],
        ["B", None, "a"],
        ["a|b"],
        ["a", "a"],
        ["ΟΔΟΣ", "İ"],
        ["\uff21", "\U0001f600"],
        ["a\n"],
    ]
)
@given(cases(st.lists(st.none() | st.text("aAbB_1 .|éÉ数", max_size=3), max_size=5)))
def test_fingerprints_ignore_order_case_and_null_names(spark, name_lists):
    actual = evaluate(
        spark,
        "names array<string>",
        zip(name_lists),
        schemas.schema_fingerprint("names"),
    )
    assert actual == [
        fingerprint(name for name in names if name is not None) for names in name_lists
    ]


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2025-03-09 02:30:00.5",
        "2025-01-01T00:00:00.12345",
        "2025-01-01T00:00:00Z",
    ]
    valid += [
        "2025-01-01T00:00:00.000001-00:30",
        "2025-01-01T00:00:00+23:59",
        "1582-10-10T00:00:00",
    ]
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01T00:00",
        "2025-01-01T00:00:00.",
        "2025-01-01",
    ]
    invalid += [
        "2025-01-01T00:00:00\n",
        "2025-01-01T00:00:00+0100",
        "0001-01-01T00:00:00+01:00",
        "",
        None,
    ]
    actual = evaluate(
        spark, "text string", zip(valid + invalid), times.parse_iso_time(col("text"))
    )
    assert actual == [*map(times.utc_time, valid), *[None] * len(invalid)]


@few_examples
@given(cases(st.tuples(st.datetimes(), st.datetimes())))
def test_timestamp_formatting_and_subtraction_match_python(spark, pairs):
    start, end = col("start"), col("end")
    expr = array(
        times.format_iso_time(start), times.seconds_between(start, end).cast("string")
    )
    deltas = [abs(end - start) for start, end in pairs]
    seconds = [
        (delta.days * 86_400 + delta.seconds) * (-1 if b < a else 1)
        for delta, (a, b) in zip(deltas, pairs)
    ]
    actual = evaluate(spark, "start timestamp_ntz, end timestamp_ntz", pairs, expr)
    assert actual == [
        [pair[0].isoformat(), str(elapsed)] for pair, elapsed in zip(pairs, seconds)
    ]


def test_converts_timezone_aware_timestamp_to_utc():
    assert times.utc_time("2025-07-01T02:00+02:00") == times.utc_time(
        datetime(2025, 7, 1, tzinfo=timezone.utc)
    )
