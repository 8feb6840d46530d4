import json
import re
from urllib.parse import unquote

import pyarrow as pa
import pytest

from lakescope.jobs.discover import discover_tables
from lakescope.operators.discovery import Discovery
from lakescope.operators.registry import validate_settings
from lakescope.plans.feeds import queries
from lakescope.sources.columnar import count_encoded_values
from lakescope.sources.feeds import select_packed_feed
from lakescope.sources.tables import read_table
from tests.brute_force import (
    FileContent,
    FeedTable,
    comparable,
    distinct,
    load_feed_tables,
    lake_bytes,
    lake_contents,
    percent,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    stopped_at_commit,
    read_table_rows,
    write_files,
)
from tests.made_up import parquet_bytes


@pytest.mark.query("table_discovery")
def test_discovery(result, data_dir):
    tables, expected = load_feed_tables(data_dir), []
    for name, table in tables.items():
        file_stats = len(table.files), sum(
            len(lake_bytes(data_dir)[path]) for path in table.files
        )
        row_count = len(table.rows)
        if not row_count:
            status, row_count = ("ok", 0) if table.is_sound else ("error", None)
            expected.append(
                (name, None, status, *file_stats, row_count, None, None, None)
            )
        for key, (column, _) in table.fields.items() if row_count else ():
            null_count = table.column(key).count(None)
            is_key = distinct(table.column(key)) == row_count
            expected.append(
                (
                    name,
                    column,
                    "ok",
                    *file_stats,
                    row_count,
                    null_count,
                    percent(null_count, row_count),
                    is_key,
                )
            )
    assert_same_rows(result.drop("distinct_count"), expected)
    for row in collect_dicts(result.filter("column_name is not null")):
        exact_count = distinct(
            tables[row["table_name"]].column(row["column_name"].lower())
        )
        assert row["distinct_count"] == pytest.approx(exact_count, rel=0.1)


def with_partition_columns(file, partition_spec):
    values = {
        key.lower(): None if "HIVE" in value else unquote(value)
        for key, value in partition_spec
    }
    data_indices = [
        i for i, name in enumerate(file.names) if name.lower() not in values
    ]
    rows = file.rows and [
        [*(row[i] for i in data_indices), *values.values()] for row in file.rows
    ]
    names = [file.names[i] for i in data_indices] + [*values]
    types = [file.types[i] for i in data_indices] + ["folder"] * len(values)
    return FileContent(names, types, file.row_count, rows)


def infer_partition_type(values):
    numeric_types = (
        ("int", r"-?\d{1,9}", int),
        ("bigint", r"-?\d+", int),
        ("double", r"-?[\d.]+", float),
    )
    for dtype, pattern, parse in numeric_types:
        if all(value is None or re.fullmatch(pattern, value) for value in values):
            return dtype, [None if value is None else parse(value) for value in values]
    return (
        "date"
        if all(re.fullmatch(r"\d{4}-\d\d-\d\d", v) for v in values if v is not None)
        else "string"
    ), values


@pytest.mark.query("partitioned_table_discovery")
def test_partitioned_discovery(result, data_dir):
    files_by_table = {}
    layouts = {}
    expected = []
    exact_counts = {}
    for path, file in lake_contents(data_dir, "lake_files_later").items():
        if match := re.fullmatch("Files/feeds/parquet/([^/]+)/(.+)", path):
            table_files = files_by_table.setdefault(match[1], {})
            if re.fullmatch(r"([^/=]+=[^/]*/)*[^._/][^/]*\.parquet", match[2]):
                partition_spec = re.findall("([^/=]+)=([^/]*)/", match[2])
                table_files[path] = file and with_partition_columns(
                    file, partition_spec
                )
                layouts.setdefault(match[1], set()).add(
                    tuple(key.lower() for key, _ in partition_spec)
                )
    for name, table in (
        (name, FeedTable(table_files)) for name, table_files in files_by_table.items()
    ):
        is_valid = table.is_sound and len(layouts[name]) == 1
        row_count = len(table.rows)
        if not (is_valid and row_count):
            status, row_count = ("ok", 0) if is_valid else ("error", None)
            expected.append(
                (name, None, status, len(table.files), row_count, None, None, None)
            )
            continue
        for key, (_, dtype) in table.fields.items():
            dtype, values = (
                infer_partition_type(table.column(key))
                if dtype == "folder"
                else (None, table.column(key))
            )
            exact_counts[name, key] = distinct(values)
            is_key = distinct(values) == row_count
            expected.append(
                (
                    name,
                    key,
                    "ok",
                    len(table.files),
                    row_count,
                    dtype,
                    values.count(None),
                    is_key,
                )
            )
    assert_same_rows(result.drop("distinct_count"), expected)
    approx_counts = {
        row[:2]: row.distinct_count
        for row in result.filter("column_name is not null").collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.1)


def test_registry_schema_lists_partition_columns_last(spark, tmp_path):
    base = write_files(
        tmp_path / "feed",
        {"t/Year=2025/area=x/1.parquet": parquet_bytes({"year": ["old"], "n": [1]})},
    )
    discover_tables(
        spark,
        base,
        "shop",
        str(tmp_path / "out"),
        table="t",
        partitioned=True,
        profile=False,
    )
    (entry,) = json.loads((tmp_path / "out/table_registry.json").read_text())
    fields = [(field["name"], field["type"]) for field in entry["inferred_schema"]]
    assert fields == [("n", "bigint"), ("year", "int"), ("area", "string")]
    assert entry["partition_columns"] == ["year", "area"]
    assert spark.read.parquet(entry["source_path_pattern"]).count() == 1


@pytest.mark.query("registry_template")
def test_registry_template(result, data_dir):
    expected = [
        (
            name,
            "market_feed",
            f"Files/feeds/parquet/{name}/*.parquet",
            [],
            None,
            "full_snapshot",
            [],
            [],
            1,
        )
        + ("additive", f"{name}.json", True, 1, "", 60, *zip(*table.fields.values()))
        for name, table in load_feed_tables(data_dir).items()
        if table.merges
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("target_table_report")
def test_single_table_report(result, data_dir):
    table = load_feed_tables(data_dir)["depot_balances"]
    expected = []
    row_count = len(table.rows)
    for position, (key, (name, dtype)) in enumerate(table.fields.items(), 1):
        null_pct = percent(table.column(key).count(None), row_count, 1)
        distinct_count = distinct(table.column(key))
        expected.append(
            (
                position,
                name,
                dtype,
                f"{row_count:,}",
                f"{null_pct}%",
                f"{distinct_count:,}",
                "YES" * (distinct_count == row_count),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("table", ["ruined", "widened", "no rows", "absent"])
def test_report_is_empty_for_table_without_readable_rows(spark, awkward_dir, table):
    assert queries.target_table_report(spark, awkward_dir, table).isEmpty()


@pytest.mark.query("schema_merge_conflicts")
def test_schema_merge_conflicts(result, data_dir):
    expected = []
    for name, table in load_feed_tables(data_dir).items():
        expected += [] if table.files else [(name, "no_files", None, None, None, None)]
        expected += [
            (name, "unreadable", path, None, None, None)
            for path, file in table.files.items()
            if not file
        ]
        expected += [(name, "type_conflict", *conflict) for conflict in table.conflicts]
    assert_same_rows(result, expected)


def check_key_constraint(table, key_columns):
    if not key_columns:
        return "no_key", None, None, None
    if not table or not table.is_sound:
        return "unreadable", None, None, None
    if not all(name and name.lower() in table.fields for name in key_columns):
        return "unknown_column", None, None, None
    non_null_keys = [
        key
        for key in zip(*(table.column(name.lower()) for name in key_columns))
        if None not in key
    ]
    null_count = len(table.rows) - len(non_null_keys)
    duplicate_count = len(non_null_keys) - len(
        {tuple(map(comparable, key)) for key in non_null_keys}
    )
    return (
        "violated" if null_count or duplicate_count else "holds",
        len(table.rows),
        null_count,
        duplicate_count,
    )


@pytest.mark.query("registry_key_check")
def test_declared_primary_keys(result, data_dir):
    entries = sorted(
        read_table_rows(data_dir, "registry_settings"),
        key=lambda entry: entry["entry_no"],
    )
    keys = {
        entry["table_name"]: entry["primary_keys"]
        for entry in entries
        if entry["table_name"] is not None
    }
    tables = load_feed_tables(data_dir)
    expected = [
        (name, *check_key_constraint(tables.get(name), key))
        for name, key in keys.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "key", [["w"], ["x.y", "id"], ["t", "s"], ["id", None], ["nope"]], ids=str
)
def test_check_keys_handles_nan_missing_nested_and_unknown_columns(
    spark, awkward_dir, key
):
    feed = select_packed_feed(
        read_table(spark, awkward_dir, "lake_files"), queries.FEED_BASE
    )
    keys_df = make_df(
        spark,
        "table_name string, primary_keys array<string>",
        [("depot_balances", key)],
    )
    expected = check_key_constraint(
        load_feed_tables(awkward_dir)["depot_balances"], key
    )
    assert_same_rows(
        Discovery(feed).check_keys(keys_df), [("depot_balances", *expected)]
    )


@pytest.mark.parametrize(
    "kind",
    [
        pa.float16(),
        pa.float64(),
        pa.uint64(),
        pa.decimal256(50, 1),
        pa.string_view(),
        pa.duration("s"),
    ],
    ids=str,
)
def test_counts_values_of_uncommon_arrow_types(kind):
    values, counts = count_encoded_values(pa.array([1, None, 2, 1]).cast(kind))
    assert (len(values.unique()), counts.to_pylist()) == (2, [2, 1])


def test_validate_settings_reports_schema_mismatches(spark, awkward_dir):
    entries = [
        (1, "depot_balances", ["overruled"]),
        (
            2,
            "depot_balances",
            ["ID", "nope", "nope"],
            "w",
            "incremental",
            ["t", None],
            ["x.y"],
        ),
        (3, "resent", None, None, "incremental"),
        (4, "no rows", [], "id", "full_snapshot"),
        (5, "retyped", ["nope"]),
    ]
    tables_df = Discovery(
        select_packed_feed(
            read_table(spark, awkward_dir, "lake_files"), queries.FEED_BASE
        )
    ).tables
    expected = [
        ("depot_balances", "primary_keys", "nope", None, "unknown_column"),
        ("depot_balances", "watermark_column", "w", "double", "unsuitable_type"),
        (
            "depot_balances",
            "partition_columns",
            "t",
            "array<string>",
            "unsuitable_type",
        ),
        ("depot_balances", "partition_columns", None, None, "unknown_column"),
        ("resent", "watermark_column", None, None, "missing"),
    ]
    assert_same_rows(
        validate_settings(tables_df, make_df(spark, "registry_settings", entries)),
        expected,
    )


@pytest.fixture
def base(tmp_path):
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False)])
    files = {
        "orders/1.parquet": parquet_bytes(pa.table({"id": [1]}, schema)),
        "orders/2.parquet": parquet_bytes(
            pa.table({"id": [2], "n": [2]}, schema.append(schema[0].with_name("n")))
        ),
        "adverts/1.parquet": parquet_bytes({"day": ["x"]}),
        "broken/1.parquet": b"",
    }
    (tmp_path / "feed/hollow").mkdir(parents=True)
    return write_files(tmp_path / "feed", files)


def test_discovery_registers_valid_tables_and_reports_errors(spark, base, tmp_path):
    discovery = discover_tables(spark, base, "shop", str(tmp_path / "out"))
    adverts, orders = json.loads((tmp_path / "out/table_registry.json").read_text())
    assert (adverts["table_name"], adverts["source_path_pattern"]) == (
        "adverts",
        f"{base}/adverts/*.parquet",
    )
    assert (orders["primary_keys"], orders["watermark_column"], len(orders)) == (
        [],
        None,
        16,
    )
    assert orders["inferred_schema"] == [
        {"name": "id", "type": "bigint", "nullable": False},
        {"name": "n", "type": "bigint", "nullable": True},
    ]
    errors = {
        row["table_name"]: row["error"]
        for row in collect_dicts(discovery.tables)
        if row["error"]
    }
    assert (
        errors.keys() == {"broken", "hollow"} and "broken/1.parquet" in errors["broken"]
    )


def test_interrupted_run_preserves_previous_registry_file(spark, base, tmp_path):
    output_dir = str(tmp_path / "out")
    registry_path = tmp_path / "out/table_registry.json"
    discover_tables(spark, base, "shop", output_dir, table="orders", profile=False)
    with stopped_at_commit(2):
        discover_tables(spark, base, "shop", output_dir, profile=False)
    assert [entry["table_name"] for entry in json.loads(registry_path.read_text())] == [
        "orders"
    ]
    discovery = discover_tables(
        spark, base, "shop", output_dir, table="absent", profile=False
    )
    assert (
        json.loads(registry_path.read_text()) == []
        and "absent" in discovery.tables.first().error
    )


def test_missing_base_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        discover_tables(spark, str(tmp_path / "absent"), "shop", str(tmp_path / "out"))
