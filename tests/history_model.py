"""Reference SCD Type 2 model for verifying the loads. The history is a list of dicts, updated row by row."""

from itertools import groupby

from lakescope.operators.scd2 import PRODUCTS
from tests.helpers import assert_same_rows, collect_dicts, group_rows, read_table_rows
from tests.made_up import OPEN_END


def key(row):
    return row["sku"], row["ean"], row["asin"]


def value(row):
    return *key(row), row["ean_qty_per_sku"]


def group_by_key(rows):
    return group_rows(rows, key)


def close(row, valid_to):
    row.update(valid_to=valid_to, is_current=False)


def make_open_version(values, valid_from):
    return dict(
        zip(PRODUCTS.history_columns, (None, *values, valid_from, OPEN_END, True))
    )


def apply_basic_load(history, source, load_time):
    current_by_key = group_by_key(row for row in history if row["is_current"])
    for row in source:
        current_versions = current_by_key.get(key(row), [])
        if None not in value(row) and any(
            None not in value(old) and value(old) != value(row)
            for old in current_versions
        ):
            for old in current_versions:
                close(old, load_time)
    current_values = {value(row) for row in history if row["is_current"]}
    return history + [
        make_open_version(new, load_time)
        for new in map(value, source)
        if None in new or new not in current_values
    ]


def assert_history(result, expected):
    """Assert that the history matches `expected`, where a surrogate key of None matches any new, unique key."""
    existing_keys = {row["surrogate_key"] for row in expected}
    rows = collect_dicts(result)
    new_keys = [
        row["surrogate_key"]
        for row in rows
        if row["surrogate_key"] not in existing_keys
    ]
    assert (
        len(new_keys)
        == len(set(new_keys))
        == sum(row["surrogate_key"] is None for row in expected)
    )
    normalized_rows = [
        row if row["surrogate_key"] in existing_keys else {**row, "surrogate_key": None}
        for row in rows
    ]
    assert_same_rows(normalized_rows, expected)


def expected_streaming_history(data_dir):
    expected = []
    for product_key, rows in group_by_key(
        read_table_rows(data_dir, "sku_snapshots")
    ).items():
        rows.sort(
            key=lambda row: (
                row["snapshot_ts"],
                row["ean_qty_per_sku"] is not None,
                row["ean_qty_per_sku"],
            )
        )
        max_qty_by_ts = {row["snapshot_ts"]: row["ean_qty_per_sku"] for row in rows}
        versions = [
            make_open_version((*product_key, quantity), next(timestamps))
            for quantity, timestamps in groupby(max_qty_by_ts, max_qty_by_ts.get)
        ]
        for version, next_version in zip(versions, versions[1:]):
            close(version, next_version["valid_from"])
        expected += versions
    return expected
