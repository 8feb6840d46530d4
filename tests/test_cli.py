import json

import pytest

from lakescope.cli import main
from lakescope.jobs.history import HistoryTable
from lakescope.jobs.run_log import RunLog
from lakescope.plans import catalog
from tests.helpers import assert_same_rows, write_files
from tests.made_up import lake


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("lake"), lake())


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_scan_publishes_summary_table(spark, run, root, tmp_path):
    stdout = run("scan", f"{root}/Capture", tmp_path, "--table", "capture_files")
    assert "partial_error" in stdout and "Schema groups" in stdout
    assert (
        spark.table("capture_files").count(),
        len(spark.table("capture_files").columns),
    ) == (3, 16)


def test_scan_delta_discovers_tables_in_directories(run, root, tmp_path):
    assert run("scan-delta", root, tmp_path).count("success") == 2


def test_discover_prints_profile_and_writes_registry(run, root, tmp_path):
    assert "5,001" in run(
        "discover",
        f"{root}/Files/feeds/parquet",
        "shop",
        tmp_path,
        "--table",
        "resent",
        "--exact",
    )
    assert (
        json.loads((tmp_path / "table_registry.json").read_text())[0]["source_system"]
        == "shop"
    )


def test_profile_table_respects_row_cap(run, root):
    stdout = run(
        "profile-table", f"{root}/Files/feeds/parquet/resent", "--row-cap", 1200
    )
    assert "id: long" in stdout and "1,200" in stdout


def test_zero_row_cap_skips_profiling_and_rows_option_sets_display_limit(
    run, root, awkward_dir
):
    assert "row_count" not in run(
        "profile-table", f"{root}/Files/feeds/parquet/resent", "--row-cap", 0
    )
    assert "top 70 rows" in run("--rows", 70, "query", "file_path_facts", awkward_dir)


def test_load_history_records_success_and_failure_in_run_log(spark, run, tmp_path):
    write_files(tmp_path, {"cities.csv": b"id,city\n1,Ulm\n"})
    base_args = "--run-log", tmp_path / "log", "load-history"
    run(
        *base_args,
        tmp_path / "cities.csv",
        tmp_path / "history",
        "--keys",
        "id",
        "--tracked",
        "city",
    )
    with pytest.raises(Exception, match="absent.csv"):
        run(*base_args, tmp_path / "absent.csv", tmp_path / "history")
    assert_same_rows(
        HistoryTable(spark, str(tmp_path / "history")).current().select("id", "city"),
        [(1, "Ulm")],
    )
    run_log = RunLog(spark, str(tmp_path / "log"))
    assert_same_rows(
        run_log.read().select("log_id", "status"), [(1, "SUCCESS"), (2, "FAILED")]
    )


def test_log_exits_writes_to_run_log(spark, run, awkward_dir, tmp_path):
    stdout = run("log-exits", f"{awkward_dir}/notebook_exits.parquet", tmp_path)
    assert f"id {RunLog(spark, str(tmp_path)).read().count()}." in stdout
