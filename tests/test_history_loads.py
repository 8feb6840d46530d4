from datetime import datetime
from itertools import combinations

import pytest

from lakescope.jobs.history import HistoryTable
from lakescope.jobs.logged_loads import load_and_reconcile
from lakescope.operators.as_of import with_valid_version
from lakescope.operators.scd2 import PRODUCTS, Dimension
from lakescope.plans import equivalent_sql
from lakescope.plans.products import queries
from lakescope.sources.stored import StoredTable
from lakescope.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    run_sql,
    stopped_at_commit,
    read_table_rows,
)
from tests.history_model import (
    assert_history,
    group_by_key,
    close,
    key,
    make_open_version,
    apply_basic_load,
    value,
)
from tests.made_up import OPEN_END

EARLIER = datetime(2025, 6, 1)
LOAD_TIME = datetime(2025, 7, 1)
LATER = datetime(2025, 8, 1)


@pytest.mark.query("scd2_load")
def test_basic_load(result, data_dir):
    expected = apply_basic_load(
        read_table_rows(data_dir, "sku_history"),
        read_table_rows(data_dir, "sku_source"),
        LOAD_TIME,
    )
    assert_history(result, expected)


@pytest.mark.query("scd2_replay_snapshots")
def test_snapshot_replay_matches_sequential_loads(result, data_dir):
    history = read_table_rows(data_dir, "sku_history")
    snapshots = read_table_rows(data_dir, "sku_snapshots")
    for snapshot_ts in sorted({row["snapshot_ts"] for row in snapshots}):
        history = apply_basic_load(
            history,
            [row for row in snapshots if row["snapshot_ts"] == snapshot_ts],
            snapshot_ts,
        )
    assert_history(result, history)


def iter_expected_loads(data_dir):
    history, snapshots, log = (
        read_table_rows(data_dir, name)
        for name in ("sku_history", "sku_snapshots", "execution_log")
    )
    for load_number, snapshot_ts in enumerate(
        sorted({row["snapshot_ts"] for row in snapshots}), 1
    ):
        source = [row for row in snapshots if row["snapshot_ts"] == snapshot_ts]
        count_before = len(history)
        previously_current = [row for row in history if row["is_current"]]
        history = apply_basic_load(history, source, snapshot_ts)
        change_counts = (
            sum(not row["is_current"] for row in previously_current),
            len(history) - count_before,
        )
        row_counts = (
            len(history),
            sum(row["is_current"] for row in history),
            len(log) + load_number,
        )
        log_fields = (
            max(row["log_id"] for row in log) + load_number,
            f"sku-load-{load_number}",
            "SUCCESS",
        )
        yield snapshot_ts, *log_fields, len(source), *change_counts, *row_counts


@pytest.mark.query("history_load_reconciliation")
def test_loads_are_reconciled(result, data_dir):
    assert_same_rows(
        result.filter("duration_sec >= 0").drop("duration_sec"),
        iter_expected_loads(data_dir),
    )


def test_interrupted_loads_are_applied_and_logged_exactly_once(spark, tmp_path):
    snapshots = make_df(
        spark, "sku_snapshots", [(EARLIER, "s", "e", "a", 1), (LATER, "s", "e", "a", 2)]
    )
    tables = (
        snapshots,
        make_df(spark, "sku_history", []),
        make_df(spark, "execution_log", []),
    )
    # The first four commits create three tables and apply the first load. Interrupt before its log write, then after.
    for commit, after in ((5, False), (1, True)):
        with stopped_at_commit(commit, after=after):
            load_and_reconcile(*tables, str(tmp_path), "own_history", "own_log")
    loads = load_and_reconcile(*tables, str(tmp_path), "own_history", "own_log")
    assert_same_rows(
        loads.select("log_id", "expired_rows", "inserted_rows"), [(1, 0, 1), (2, 1, 1)]
    )
    assert_same_rows(
        spark.sql("select surrogate_key, is_current from own_history"),
        [(1, False), (2, True)],
    )
    assert_same_rows(
        spark.sql("select pipeline_run_id from own_log"),
        [("sku-load-1",), ("sku-load-2",)],
    )


def test_surrogate_keys_stay_unique_when_existing_keys_reach_bigint_max(
    spark, tmp_path
):
    existing_keys = [2**63 - 1, -(2**63), 5]
    seed = make_df(
        spark,
        "sku_history",
        [
            (key, f"s{key}", "e", "a", 1, EARLIER, OPEN_END, True)
            for key in existing_keys
        ],
    )
    source = make_df(
        spark,
        "sku_source",
        [(f"s{key}", "e", "a", 1) for key in (*existing_keys, 1, 2)],
    )
    loaded = collect_dicts(
        HistoryTable(spark, str(tmp_path), seed=seed).load_full(source, LOAD_TIME)
    )
    assert len({row["surrogate_key"] for row in loaded}) == 5
    assert {row["sku"] for row in loaded if row["load_action"] == "inserted"} == {
        "s1",
        "s2",
    }


@pytest.mark.query("scd2_load_validated")
def test_validated_load(result, data_dir):
    history = sorted(
        read_table_rows(data_dir, "sku_history"),
        key=lambda row: (row["valid_from"], row["surrogate_key"]),
    )
    current_by_key = group_by_key(row for row in history if row["is_current"])
    for business_key, rows in group_by_key(
        read_table_rows(data_dir, "sku_source")
    ).items():
        if len(set(map(value, rows))) == 1:
            unchanged_row = next(
                (
                    row
                    for row in current_by_key.get(business_key, [])
                    if value(row) == value(rows[0])
                ),
                None,
            )
            history += (
                [] if unchanged_row else [make_open_version(value(rows[0]), LOAD_TIME)]
            )
            for row in current_by_key.get(business_key, []):
                if row is not unchanged_row:
                    close(row, LOAD_TIME)
    assert_history(result, history)


@pytest.mark.query("scd2_load_with_deletes")
def test_full_load(result, data_dir):
    history, source = read_table_rows(data_dir, "sku_history"), read_table_rows(
        data_dir, "sku_source"
    )
    source_values = set(map(value, source))
    source_keys = set(map(key, source))
    new_values = source_values - {value(row) for row in history if row["is_current"]}
    for row in history:
        row["load_action"] = "untouched"
        if row["is_current"] and value(row) not in source_values:
            close(row, LOAD_TIME)
            row["load_action"] = "replaced" if key(row) in source_keys else "deleted"
    history += [
        {**make_open_version(values, LOAD_TIME), "load_action": "inserted"}
        for values in new_values
    ]
    assert_history(result, history)


@pytest.mark.parametrize("short_history", [0, 3])
def test_as_of_join_is_independent_of_short_history_threshold(
    spark, awkward_dir, short_history
):
    ledger, history = (
        read_table(spark, awkward_dir, name) for name in ("stock_ledger", "sku_history")
    )
    joined = with_valid_version(ledger, history, PRODUCTS, "event_ts", short_history)
    expected = [
        list(row.values())[:4]
        for row in run_sql(awkward_dir, equivalent_sql(queries.ledger_as_of_join))
    ]
    matches = joined.select(
        "ledger_id", "match_status", "version.surrogate_key", "version.valid_from"
    )
    assert_same_rows(matches, expected)


def test_as_of_join_skips_merge_for_overlapping_versions_with_few_boundaries(
    spark, monkeypatch
):
    days = [datetime(2025, 1, day) for day in range(1, 13)]
    spans = [*combinations(days[1:5], 2), *combinations(days[6:11], 2)]
    history = make_df(
        spark,
        "sku_history",
        [(i, "s", "e", "a", 1, *span, False) for i, span in enumerate(spans)],
    )
    facts = make_df(
        spark,
        "sku string, ean string, asin string, at timestamp_ntz",
        [("s", "e", "a", ts) for ts in days],
    )
    monkeypatch.delattr("lakescope.operators.as_of._merge")
    joined = with_valid_version(facts, history, PRODUCTS, "at", short_history=10)
    expected_keys = [
        max(
            (i for i, (start, end) in enumerate(spans) if start <= ts < end),
            default=None,
        )
        for ts in days
    ]
    assert_same_rows(
        joined.select("at", "version.surrogate_key"), zip(days, expected_keys)
    )


JOBS = {
    "load": lambda table, source, snapshots: table.load(source, LOAD_TIME),
    "replay": lambda table, source, snapshots: table.replay(snapshots),
    "load_validated": lambda table, source, snapshots: table.load_validated(
        source, LOAD_TIME
    ),
    "load_full": lambda table, source, snapshots: table.load_full(source, LOAD_TIME),
    "roll_back": lambda table, source, snapshots: table.roll_back("2025-04-01"),
    "repair": lambda table, source, snapshots: table.repair(),
    "rekey": lambda table, source, snapshots: table.rekey(),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_are_atomic_and_idempotent(spark, awkward_dir, tmp_path, name):
    seed, *inputs = (
        read_table(spark, awkward_dir, table)
        for table in ("sku_history", "sku_source", "sku_snapshots")
    )

    def open_table():
        return HistoryTable(spark, str(tmp_path), seed=seed).create_if_absent()

    open_table()
    with stopped_at_commit(2 if name in ("load_validated", "rekey") else 1):
        JOBS[name](open_table(), *inputs)
    assert_same_rows(open_table().read(), seed)
    JOBS[name](open_table(), *inputs)
    first_run_rows = collect_dicts(open_table().read())
    JOBS[name](open_table(), *inputs)
    assert_same_rows(open_table().read(), first_run_rows)
    assert not open_table().read().exceptAll(seed).isEmpty()


def test_rejected_rows_are_quarantined(spark, tmp_path):
    conflicting = [("a", None, "x", 1), ("a", None, "x", 1), ("a", None, "x", None)]
    table = HistoryTable(spark, str(tmp_path))
    rejected = table.load_validated(
        make_df(spark, "sku_source", [*conflicting, ("b", None, "x", 2)]), LOAD_TIME
    )
    assert_same_rows(rejected.drop("load_time"), conflicting)
    assert_same_rows(table.read(), [(1, "b", None, "x", 2, LOAD_TIME, OPEN_END, True)])


def test_late_snapshot_requires_rollback_and_gets_new_surrogate_keys(spark, tmp_path):
    def make_source(quantity):
        return make_df(spark, "sku_source", [("s", "e", "a", quantity)])

    table = (
        HistoryTable(spark, str(tmp_path))
        .load(make_source(1), EARLIER)
        .load(make_source(3), LATER)
    )
    with pytest.raises(ValueError, match="older than the last load"):
        table.load(make_source(2), LOAD_TIME)
    table.roll_back(EARLIER).load(make_source(2), LOAD_TIME)
    assert table.snapshots == [EARLIER, LOAD_TIME]
    expected = [
        (1, "s", "e", "a", 1, EARLIER, LOAD_TIME, False),
        (3, "s", "e", "a", 2, LOAD_TIME, OPEN_END, True),
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("method", ["load", "load_validated", "load_full"])
def test_custom_dimension_loads_without_rewriting_closed_rows(spark, tmp_path, method):
    table = HistoryTable(spark, str(tmp_path), Dimension(["id"], ["city", "tier"]))

    def load_and_list_files(load_time, *rows):
        getattr(table, method)(
            make_df(spark, "id int, city string, tier int", rows), load_time
        )
        return set(StoredTable(spark, str(tmp_path)).read().inputFiles())

    load_and_list_files(EARLIER, (1, "Ulm", 1), (2, "Gent", 1))
    files = load_and_list_files(LOAD_TIME, (1, "Ulm", 2), (2, "Gent", 1))
    assert files & load_and_list_files(LATER, (1, "Ulm", 2), (2, "Lyon", 1))
    expected = [
        (1, "Ulm", 1, LOAD_TIME),
        (1, "Ulm", 2, OPEN_END),
        (2, "Gent", 1, LATER),
        (2, "Lyon", 1, OPEN_END),
    ]
    assert_same_rows(table.read().select("id", "city", "tier", "valid_to"), expected)
