"""Test that per-folder reports give the same results for edge-case scan records, whichever folders are hot keys."""

from datetime import datetime

import pytest

from lakescope.operators import drift, joins
from tests.helpers import assert_same_rows, make_df

ONE = datetime(2025, 6, 1)
TWO = datetime(2025, 6, 2)


def record(path, scan_ts, row_count, column_stats):
    return {
        "file_path": path,
        "scan_ts": scan_ts,
        "row_count": row_count,
        "column_stats": column_stats,
    }


# Synthetic data: duplicates, two conflicting records for one file, null keys, and column names that need escaping.
EDGE_CASE_RECORDS = [
    *[record("a/1", ONE, 10, [("id", "int", 1)])] * 40,
    record(
        "a\\1",
        ONE,
        10,
        [("ID", "long", 2), ("id", "text", 9), (None, "int", None), None],
    ),
    *[record("a/2", ONE, 20, [('"ü\\\n', '["', 5), ("", None, 0)])] * 2,
    record("a/3", ONE, 10, []),
    record("a/4", ONE, 10, None),
    record("a/5", ONE, 10, [("id", "int", None)]),
    record("a/5", TWO, None, [("id", "long", 3)]),
    record("b/1", None, 5, [("id", "int", 1)]),
    record("b/2", None, 5, [("id", "int", 1)]),
    record("b/3", None, 5, [("qty", "int", 1)]),
    record("b/3", None, 5, [("QTY", "int", 1)]),
    record("bare", TWO, 4, [("id", "int", 1)]),
    *[record(None, ONE, 4, [("id", "int", 2)])] * 2,
    record(None, ONE, 0, [("qty", "int", 0)]),
    record(None, TWO, 0, [("qty", "", 0)]),
]


@pytest.fixture(params=[1, 2_000, 1_000_000], ids=["none hot", "one hot", "all hot"])
def records(request, spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_KEYS_PER_TASK", request.param)
    return make_df(spark, "scan_records", EDGE_CASE_RECORDS)


def test_find_outlier_files_handles_edge_cases(records):
    expected = [
        (ONE, "a/2", "a", ["id"], ["", '"ü\\\n'], 3),
        (ONE, "a/3", "a", ["id"], [], 3),
        *[(None, "b/3", "b", ["id"], ["qty"], 2)] * 2,
        (ONE, None, None, ["id"], ["qty"], 1),
    ]
    assert_same_rows(drift.find_outlier_files(records), expected)
