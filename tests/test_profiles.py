from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import raise_error

from lakescope.jobs.growing_profile import IncrementalProfile
from lakescope.operators import keys, profile
from lakescope.plans.profiles import queries
from lakescope.sources.tables import read_table
from tests.brute_force import comparable, distinct, extension, percent
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    stopped_at_commit,
    read_table_rows,
)


def rows_to_columns(rows):
    return {name: [row[name] for row in rows] for name in rows[0]}


def assert_profile_estimates(rows, columns):
    assert sorted(row["column_name"] for row in rows) == sorted(columns)
    for row in rows:
        values = columns[row["column_name"]]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert row["distinct_count"] == pytest.approx(distinct(values), rel=0.1)


def assert_quantiles(values, estimates):
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )


def find_minimal_keys(rows):
    eligible_columns = {
        name: list(map(comparable, values))
        for name, values in sorted(rows_to_columns(rows).items())
        if not any(isinstance(value, list | dict | None) for value in values)
    }
    minimal_keys = []
    for names in (
        names for size in (1, 2, 3) for names in combinations(eligible_columns, size)
    ):
        if not any(set(key) <= set(names) for key in minimal_keys) and len(
            set(zip(*map(eligible_columns.get, names)))
        ) == len(rows):
            minimal_keys.append(names)
    return [(",".join(names), len(names), len(rows)) for names in minimal_keys]


@pytest.mark.query("table_profile_approx")
def test_approximate_profiles(result, data_dir):
    profiles_by_table = group_rows(collect_dicts(result), lambda row: row["table_name"])
    assert profiles_by_table.keys() == set(queries.LARGE_TABLES)
    for name, rows in profiles_by_table.items():
        assert_profile_estimates(rows, rows_to_columns(read_table_rows(data_dir, name)))
        assert all(
            row["null_pct"] == percent(row["null_count"], row["row_count"])
            for row in rows
        )


@pytest.mark.parametrize(
    "profiler", [profile.exact_profile, profile.approximate_profile]
)
def test_profilers_handle_arbitrary_column_names_and_types(spark, profiler):
    distinct_counts = {
        "map(1, 'a', 2, null), map(2, null, 1, 'a'), map()": 2,
        "array(0d, double('nan')), array(-0d, double('nan')), array(null, 0d)": 2,
        "struct(1, int(null)), struct(int(null), 1), null": 2,
        "array('a;', 'b'), array('a', ';b'), array('a;;b')": 3,
        "x'ff', x'fe', x'ff'": 2,
        "parse_json('1'), parse_json('\"1\"'), parse_json('1')": 2,
        "timestamp'2025-11-02 05:30:00Z', timestamp'2025-11-02 06:30:00Z', null": 2,
        "interval 1 day, interval 24 hours, interval 1 hour": 2,
        "0f, -0f, float('nan')": 2,
        "null, null, null": 0,
    }
    names = ["a.b", "a b", "t`k", "same", "same", "SAME", "index", "value", "count", ""]
    df = (
        spark.range(3)
        .selectExpr(*[f"array({values_sql})[id]" for values_sql in distinct_counts])
        .toDF(*names)
    )
    assert_same_rows(
        profiler(df).select("column_name", "distinct_count"),
        zip(names, distinct_counts.values()),
    )


@pytest.mark.query("capped_table_profile")
def test_capped_profiles(result, data_dir):
    columns = rows_to_columns(read_table_rows(data_dir, "stock_ledger"))
    total = len(columns["ledger_id"])
    rows = collect_dicts(result)
    assert len(rows) == 2 * len(columns)
    for row in rows:
        values = columns[row["column_name"]]
        excluded_count = max(total - row["row_cap"], 0)
        assert (row["row_count"], row["is_sampled"]) == (
            total - excluded_count,
            excluded_count > 0,
        )
        assert 0 <= values.count(None) - row["null_count"] <= excluded_count
        assert 0 <= distinct(values) - row["distinct_count"] <= excluded_count
        assert row["likely_pk_candidate"] or row["column_name"] != "ledger_id"


def test_zero_row_cap_skips_profiling(spark):
    assert profile.profile_sample(
        spark.range(9).select(raise_error("was read").cast("int")), 0
    ).isEmpty()


@pytest.mark.query("composite_key_candidates")
def test_composite_keys(result, data_dir):
    tables = {
        name: read_table_rows(data_dir, name)
        for name in ("stock_ledger", "sku_history")
    }
    expected = [
        (name, *key) for name, rows in tables.items() for key in find_minimal_keys(rows)
    ]
    assert_same_rows(result, expected)


def test_key_discovery_is_independent_of_sample_sizes(spark, awkward_dir):
    ledger = read_table(spark, awkward_dir, "stock_ledger")
    actual = keys.minimal_keys(ledger, glance_cells=40, screened_rows=20)
    assert_same_rows(
        actual, find_minimal_keys(read_table_rows(awkward_dir, "stock_ledger"))
    )
    assert_same_rows(
        keys.key_verdicts(ledger, glance_cells=40), keys.key_verdicts(ledger)
    )


@pytest.mark.query("frequent_values")
def test_frequent_values(result, data_dir):
    rows = read_table_rows(data_dir, "stock_ledger")
    counts = Counter(
        cell for row in rows for cell in row.items() if isinstance(cell[1], str)
    )
    actual = {(name, value): stats for name, value, *stats in result.collect()}
    assert actual.keys() >= {
        cell for cell, count in counts.items() if count >= len(rows) / 100
    }
    for cell, (estimate, total) in actual.items():
        assert (
            total == len(rows)
            and counts[cell] >= total / 200
            and abs(estimate - counts[cell]) <= total / 200
        )


@pytest.mark.query("incremental_table_profile")
def test_monthly_profiles(result, data_dir):
    rows = read_table_rows(data_dir, "stock_ledger")
    load_months = [row["loaded_at"].date().replace(day=1) for row in rows]
    profiles_by_month = group_rows(collect_dicts(result), lambda row: row["load_month"])
    assert profiles_by_month.keys() == set(load_months)
    for month, actual in profiles_by_month.items():
        assert_profile_estimates(
            actual,
            rows_to_columns(
                [
                    row
                    for row, load_month in zip(rows, load_months)
                    if load_month <= month
                ]
            ),
        )


def test_incremental_profile_completes_latest_month_and_skips_earlier_months(
    spark, awkward_dir, tmp_path
):
    def open_profile():
        return IncrementalProfile(spark, str(tmp_path), "loaded_at")

    ledger = read_table(spark, awkward_dir, "stock_ledger")
    with stopped_at_commit(1, after=True):
        open_profile().catch_up(ledger.filter("loaded_at < '2025-02-10'"))
    actual = open_profile().catch_up(ledger.filter("loaded_at >= '2025-01-25'")).read()
    expected = queries.incremental_table_profile(spark, awkward_dir)
    assert_same_rows(actual.drop("distinct_count"), expected.drop("distinct_count"))


@pytest.mark.query("file_size_quantiles")
def test_size_quantiles(result, data_dir):
    files = (
        entry
        for entry in read_table_rows(data_dir, "archive_entries")
        if entry["is_file"]
    )
    groups = group_rows(files, lambda entry: extension(entry["entry_name"]))
    for name, *exact_stats, p50, p90, p99 in result.collect():
        sizes = [entry["size_bytes"] for entry in groups.pop(name)]
        assert exact_stats == [len(sizes), sum(sizes), min(sizes), max(sizes)]
        assert_quantiles(sizes, {0.5: p50, 0.9: p90, 0.99: p99})
    assert not groups


@pytest.mark.query("run_duration_quantiles")
def test_duration_quantiles(result, data_dir):
    runs = (
        run
        for run in read_table_rows(data_dir, "execution_log")
        if run["duration_sec"] is not None
    )
    valid_runs = (
        run for run in runs if run["status"] == "SUCCESS" and run["duration_sec"] >= 0
    )
    groups = group_rows(valid_runs, lambda run: run["notebook_name"])
    for name, *exact_stats, p50, p95, p99 in result.collect():
        durations = [run["duration_sec"] for run in groups.pop(name)]
        assert exact_stats == [len(durations), max(durations)]
        assert_quantiles(durations, {0.5: p50, 0.95: p95, 0.99: p99})
    assert not groups
