import json
from pathlib import Path

import pytest

from lakescope.jobs.run_log import RunLog
from lakescope.operators.exits import validate_payloads, log_rows
from lakescope.plans import equivalent_sql
from lakescope.plans.runs import queries
from lakescope.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    group_rows,
    run_sql,
    stopped_at_commit,
    read_table_rows,
)


@pytest.mark.query("failure_alerts")
def test_every_failed_exit_produces_one_alert_card(result, data_dir):
    failed_exits = {
        row["exit_id"]: row
        for row in read_table_rows(data_dir, "notebook_exits")
        if row["status"] == "FAILED"
    }
    for exit_id, *alert_fields, card in result.collect():
        exit_row, card = failed_exits.pop(exit_id), json.loads(card)
        source_fields = [
            exit_row[name] or ""
            for name in ("pipeline_run_id", "notebook_name", "activity_error")
        ]
        assert alert_fields == [
            *source_fields,
            exit_row["reported_at"].isoformat(timespec="seconds") + "Z",
        ]
        facts = zip(
            ["Pipeline Run ID", "Notebook", "Error", "Time (UTC)"], alert_fields
        )
        assert card["sections"] == [
            {"facts": [{"name": name, "value": value} for name, value in facts]}
        ]
        assert (
            (card["@type"], card["themeColor"]) == ("MessageCard", "FF0000")
            and card["title"]
            and card["summary"]
        )
    assert not failed_exits


def test_exported_payloads_match_execution_log(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "new_folder", lambda _, label: str(tmp_path / label))
    log = {row["log_id"]: row for row in read_table_rows(data_dir, "execution_log")}
    exported = queries.exit_payload_export(spark, data_dir).collect()
    for log_id, *timestamps, payload in exported:
        run = log.pop(log_id)
        assert timestamps == [
            run[name] and run[name].isoformat() for name in ("start_time", "end_time")
        ]
        values = (
            run["notebook_name"],
            run["status"],
            *timestamps,
            run["error_message"] or None,
        )
        names = "notebook_name", "status", "start_time", "end_time", "error_message"
        assert json.loads(payload, object_pairs_hook=list) == list(zip(names, values))
    lines = [
        line
        for file in Path(tmp_path).glob("*/part*")
        for line in file.read_bytes().splitlines()
    ]
    assert not log and sorted(lines) == sorted(row.payload.encode() for row in exported)


@pytest.mark.query("logged_job_run")
def test_nightly_jobs_run_regardless_of_previous_job_status(result, data_dir):
    non_null_rows = {
        tuple(row.values())
        for row in read_table_rows(data_dir, "sku_source")
        if None not in row.values()
    }
    conflicts = sum(
        len(rows) > 1
        for rows in group_rows(non_null_rows, lambda row: row[:3]).values()
    )
    expected_check = (
        ("FAILED", f"conflicting keys: {conflicts}", True)
        if conflicts
        else ("SUCCESS", None, False)
    )
    runs = sorted(result.collect())
    assert [run[:6] for run in runs] == [
        (1, "nightly-1", "nb_profile_ledger", "SUCCESS", None, False),
        (2, "nightly-1", "nb_check_source", *expected_check),
        (3, "nightly-1", "nb_publish_current", "SUCCESS", None, False),
    ]
    timestamps = [ts for run in runs for ts in (run.start_time, run.end_time)]
    assert timestamps == sorted(timestamps)
    assert all(
        run.duration_sec == (run.end_time - run.start_time).seconds for run in runs
    )


def test_run_log_propagates_results_and_exceptions_and_stores_payloads(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    assert log.run("r1", "adds", lambda: 1 + 1) == 2
    with pytest.raises(KeyError), log.logged("r1", "fails"):
        raise KeyError()
    success, failure = (
        json.loads(row.exit_payload)
        for row in log.entries.read().orderBy("log_id").collect()
    )
    assert (len(success), success["status"], success["error_message"]) == (
        5,
        "SUCCESS",
        None,
    )
    assert (len(failure), failure["status"], failure["error_message"]) == (
        5,
        "FAILED",
        "KeyError()",
    )
    assert [alert["notebook_name"] for alert in collect_dicts(log.outbox.read())] == [
        "fails"
    ]


def test_next_run_queues_alert_missed_by_interrupted_run(spark, tmp_path):
    with stopped_at_commit(2):
        RunLog(spark, str(tmp_path)).attempt("r1", "fails", lambda: 1 / 0)
    log = RunLog(spark, str(tmp_path))
    assert [log.attempt(run_id, "works", lambda: None) for run_id in ("r2", "r3")] == [
        None,
        None,
    ]
    assert_same_rows(
        log.outbox.read().select("notebook_name", "error_text"),
        [("fails", "division by zero")],
    )


def test_extra_payload_fields_may_have_any_name(spark):
    payload = json.dumps(
        {
            "_seal": "x",
            "start_time": "2025-01-01T00:00:00",
            "end_time": "2025-01-01T00:00:07",
        }
    )
    exits = make_df(spark, "notebook_exits", [(1, "r", "n", "SUCCESS", payload)])
    assert_same_rows(log_rows(exits).select("duration_sec"), [(7,)])
    assert_same_rows(validate_payloads(exits).select("verdict"), [("incomplete",)])


def test_overlapping_jobs_do_not_lose_log_entries(spark, tmp_path):
    with RunLog(spark, str(tmp_path)).logged("r1", "slow"):
        RunLog(spark, str(tmp_path)).run("r2", "quick", lambda: None)
    assert_same_rows(
        RunLog(spark, str(tmp_path)).read().select("log_id", "notebook_name"),
        [(1, "quick"), (2, "slow")],
    )


def test_exits_replayed_after_interruption_are_deduplicated(
    spark, awkward_dir, tmp_path
):
    def open_log():
        return RunLog(spark, str(tmp_path)).create_if_absent(
            read_table(spark, awkward_dir, "execution_log")
        )

    exits = read_table(spark, awkward_dir, "notebook_exits")
    first_batch = exits.filter("reported_at < '2025-03-10'")
    open_log().queue_alerts(first_batch)
    with stopped_at_commit(2, after=True):
        open_log().append(first_batch, queries.LOGGED_AT)
    final_log = (
        open_log().append(exits, queries.LOGGED_AT).queue_alerts(exits).compact()
    )

    assert_same_rows(
        final_log.read(), run_sql(awkward_dir, equivalent_sql(queries.run_log_append))
    )
    logged_ids = final_log.entries.read().select("exit_id").dropna()
    rejected_ids = (
        final_log.rejected.read()
        .filter("reason rlike 'is null|exceeds'")
        .select("exit_id")
    )
    assert_same_rows(logged_ids.union(rejected_ids), exits.select("exit_id").distinct())
    failed_ids = exits.filter("status = 'FAILED'").select("exit_id").distinct()
    assert_same_rows(final_log.outbox.read().select("exit_id"), failed_ids)
