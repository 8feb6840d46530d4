"""Tests for registry-driven loads. All input files, including the corrupt ones, are synthetic."""

from datetime import date, datetime, time, timezone

import pytest

from lakescope.jobs.registry_load import Targets
from tests.brute_force import load_feed_tables
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    stopped_at_commit,
    read_table_rows,
    write_files,
)
from tests.made_up import parquet_bytes, corrupt_parquet_pages

DAYS = [date(2025, 3, day) for day in range(8, 12)]


def as_time(value):
    return (
        value.replace(tzinfo=None)
        if isinstance(value, datetime)
        else value and datetime.combine(value, time())
    )


def simulate_registry_load(entry, sources):
    is_incremental = entry["load_type"] == "incremental"
    watermark_col = (entry["watermark_column"] or "").lower()
    watermarks, target_types = [], {}
    for load_number, source in enumerate(sources, 1):
        source_types = (
            {name: dtype for name, (_, dtype) in source.fields.items()}
            if source
            else {}
        )
        is_compatible = (
            source_types.get(watermark_col) in ("date", "timestamp")
            and source_types | target_types == target_types | source_types
        )
        new_watermarks, high_watermark = None, max(
            filter(None, watermarks), default=None
        )
        if source and source.is_sound and not is_incremental:
            new_watermarks = watermarks = [None] * len(source.rows)
        elif source and source.is_sound and is_compatible:
            new_watermarks = [
                ts
                for ts in map(as_time, source.column(watermark_col))
                if not watermarks or ts and high_watermark and ts > high_watermark
            ]
            watermarks, target_types = (
                watermarks + new_watermarks,
                target_types | source_types,
            )
        status = "FAILED" if new_watermarks is None else "SUCCESS"
        yield entry["table_name"], load_number, status, len(new_watermarks or []), len(
            watermarks
        ), max(filter(None, watermarks), default=None)


@pytest.mark.query("registry_driven_load")
def test_two_loads_of_every_enabled_table(result, data_dir):
    entries = sorted(
        read_table_rows(data_dir, "registry_settings"),
        key=lambda entry: entry["entry_no"],
    )
    snapshots = [
        load_feed_tables(data_dir, lake) for lake in ("lake_files", "lake_files_later")
    ]
    expected = []
    for name, entry in {entry["table_name"]: entry for entry in entries}.items():
        if name is not None and entry["enabled"] is not False:
            expected += simulate_registry_load(
                entry, [tables.get(name) for tables in snapshots]
            )
    assert_same_rows(result, expected)


def test_targets_preserve_types_add_columns_and_recover_from_interruption(
    spark, tmp_path
):
    noon = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
    first_batch = {
        "grown/1.parquet": parquet_bytes(
            {"Day": [*DAYS[:2], None], "tags": [["a"], [], None], "at": [noon] * 3}
        ),
        "replaced/1.parquet": parquet_bytes({"id": [1, 1]}),
        "retyped/1.parquet": parquet_bytes({"day": DAYS[:1], "id": [1]}),
        "ruined/1.parquet": parquet_bytes({"id": [1]}),
    }
    second_batch = {
        "grown/2.parquet": parquet_bytes(
            {"note": ["late", "new", "undated"], "DAY": [DAYS[1], DAYS[2], None]}
        ),
        "replaced/1.parquet": parquet_bytes({"id": ["x"]}),
        "retyped/1.parquet": parquet_bytes({"day": DAYS[1:2], "id": ["x"]}),
        "ruined/2.parquet": corrupt_parquet_pages(parquet_bytes({"id": range(9)})),
    }
    entries = [
        (1, "grown", None, "day", "incremental"),
        (2, "retyped", None, "day", "incremental"),
    ]
    registry = make_df(
        spark, "registry_settings", [*entries, (3, "replaced"), (4, "ruined")]
    )

    def load(files):
        return Targets(spark, str(tmp_path / "targets")).load(
            registry, write_files(tmp_path / "feed", files)
        )

    load(first_batch)
    with stopped_at_commit(1, after=True):
        load(second_batch)
    targets = load(second_batch)

    evolved_df = targets.read("grown")
    noon_ntz = noon.replace(tzinfo=None)
    assert evolved_df.dtypes == [
        ("Day", "date"),
        ("tags", "array<string>"),
        ("at", "timestamp_ntz"),
        ("note", "string"),
    ]
    initial_rows = [
        (DAYS[0], ["a"], noon_ntz, None),
        (DAYS[1], [], noon_ntz, None),
        (None, None, noon_ntz, None),
    ]
    assert_same_rows(evolved_df, [*initial_rows, (DAYS[2], None, None, "new")])
    assert_same_rows(targets.read("replaced"), [("x",)])
    assert_same_rows(targets.read("ruined"), [(1,)])
    errors = {
        row["table_name"]: row["error"]
        for row in collect_dicts(targets.outcomes())
        if row["status"] == "FAILED"
    }
    assert errors.keys() == {"retyped", "ruined"}
    assert "column id" in errors["retyped"] and "2.parquet" in errors["ruined"]
