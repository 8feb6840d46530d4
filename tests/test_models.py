import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from lakescope.models.error_causes import cluster_errors
from lakescope.models.renames import match_renamed_columns, apply_renames
from lakescope.models.row_counts import predict_row_counts
from lakescope.models.runs import predict_failures
from lakescope.plans.predictions.queries import (
    column_rename_matching,
    error_message_clusters,
)
from lakescope.sources.tables import read_table
from tests.brute_force import extension
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    collect_dicts,
    make_df,
    group_rows,
    read_table_rows,
)

JUNE = datetime(2025, 6, 1)


def split(rows, time_col):
    return [row for row in rows if row[time_col] < JUNE], [
        row for row in rows if row[time_col] >= JUNE
    ]


def fit_baseline(train_rows, key_fn, target_fn, agg_fn):
    """Return a predictor that uses the target's per-key aggregate, or its global aggregate for unseen keys."""
    agg_by_key = {
        key: agg_fn(map(target_fn, rows))
        for key, rows in group_rows(train_rows, key_fn).items()
    }
    global_agg = agg_fn(map(target_fn, train_rows))
    return lambda row: agg_by_key.get(key_fn(row), global_agg)


def area_under_curve(rows, score_fn):
    negatives, positives = (
        sorted(score_fn(row) for row in rows if row["status"] == status)
        for status in ("SUCCESS", "FAILED")
    )
    return fmean(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives))


def notebook(run):
    return run["notebook_name"]


def get_started_runs(data_dir):
    return [
        run for run in read_table_rows(data_dir, "execution_log") if run["start_time"]
    ]


@pytest.mark.query("row_count_model")
def test_row_count_model_meets_per_extension_baseline(result, data_dir):
    records = sorted(
        read_table_rows(data_dir, "scan_records"), key=lambda record: record["scan_ts"]
    )
    latest = {record["file_path"]: record for record in records}.values()
    usable = [
        file
        for file in latest
        if file["column_stats"] and file["modified_at"] and file["file_size_bytes"] > 0
    ]
    train_rows, test_rows = split(usable, "modified_at")
    predicted = {path: row_count for path, _, row_count in result.collect()}
    predict_rows_per_byte = fit_baseline(
        [file for file in train_rows if (file["row_count"] or 0) > 0],
        lambda file: extension(file["file_path"]),
        lambda file: file["row_count"] / file["file_size_bytes"],
        median,
    )

    def mean_abs_log_error(predict):
        labeled_files = [file for file in test_rows if (file["row_count"] or 0) > 0]
        return fmean(
            abs(math.log(predict(file) / file["row_count"])) for file in labeled_files
        )

    assert predicted.keys() == {file["file_path"] for file in test_rows}
    assert all(0 < row_count < math.inf for row_count in predicted.values())
    assert mean_abs_log_error(
        lambda f: predicted[f["file_path"]]
    ) <= 1.05 * mean_abs_log_error(
        lambda f: predict_rows_per_byte(f) * f["file_size_bytes"]
    )


@pytest.mark.query("run_duration_model")
def test_duration_model_meets_per_notebook_baseline(result, data_dir):
    runs = [
        run
        for run in get_started_runs(data_dir)
        if run["status"] == "SUCCESS" and run["duration_sec"] is not None
    ]
    train_rows, test_rows = split(
        [run for run in runs if run["duration_sec"] >= 0], "start_time"
    )
    predicted = {row.log_id: row.predicted_sec for row in result.collect()}
    baseline = fit_baseline(
        train_rows, notebook, lambda run: run["duration_sec"], median
    )

    def mean_abs_log_error(predict):
        return fmean(
            abs(math.log1p(predict(run)) - math.log1p(run["duration_sec"]))
            for run in test_rows
        )

    assert predicted.keys() == {run["log_id"] for run in test_rows}
    assert all(0 <= seconds < math.inf for seconds in predicted.values())
    assert mean_abs_log_error(
        lambda run: predicted[run["log_id"]]
    ) <= 1.05 * mean_abs_log_error(baseline)


@pytest.mark.query("run_failure_model")
def test_failure_model_auc_meets_per_notebook_baseline(result, data_dir):
    runs = [
        run
        for run in get_started_runs(data_dir)
        if run["status"] in ("SUCCESS", "FAILED")
    ]
    train_rows, test_rows = split(runs, "start_time")
    risks = {row.log_id: row.failure_risk for row in result.collect()}
    baseline = fit_baseline(
        train_rows, notebook, lambda run: run["status"] == "FAILED", fmean
    )
    assert risks.keys() == {run["log_id"] for run in test_rows} and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    assert (
        area_under_curve(test_rows, lambda run: risks[run["log_id"]])
        >= area_under_curve(test_rows, baseline) - 0.05
    )


def test_failure_model_has_no_leakage_from_unfinished_runs(spark, awkward_dir):
    log = read_table(spark, awkward_dir, "execution_log")
    cutoff = "timestamp_ntz'2025-06-02'"
    is_known = expr(
        f"start_time < '2025-06-01' or (start_time < {cutoff} and end_time < {cutoff})"
    )
    relabeled = log.withColumn(
        "status",
        when(is_known | (log.status != "SUCCESS"), log.status).otherwise("FAILED"),
    )
    started_ids = log.filter(f"start_time <= {cutoff}").select("log_id")
    risks = [
        predict_failures(df, JUNE).join(started_ids, "log_id")
        for df in (log, relabeled)
    ]
    assert not started_ids.isEmpty()
    assert_same_rows(*[df.select("log_id", F.round("failure_risk", 6)) for df in risks])


def test_row_count_model_has_no_target_leakage(spark, awkward_dir):
    records = read_table(spark, awkward_dir, "scan_records")
    masked = records.withColumn(
        "row_count", expr("if(modified_at < '2025-06-01', row_count, null)")
    )
    assert_same_rows(
        *[predict_row_counts(df, JUNE).drop("row_count") for df in (records, masked)]
    )


def test_errors_cluster_by_cause_across_message_variants_and_languages(spark):
    # Synthetic messages. A retry reports the same cause using its second template.
    trace = 'Traceback (most recent call last):\n  File "{1}.py", line {0}\n'
    causes = [
        (trace + "ZeroDivisionError: division by zero", "division by zero"),
        (
            trace + "OSError: no space left on device",
            trace + "OSError: no space left on the device",
        ),
        (
            "Timed out after {0} s while waiting for {1}",
            "Job stopped: TIMED OUT AFTER {0} S WHILE WAITING FOR {1}",
        ),
        (
            "Access denied to folder /data/{1}/{0}",
            "Zugriff verweigert für Ordner D:\\{1}",
        ),
        ("Column '{1}' is missing from the input", "列 '{1}' が見つかりません"),
        ("Worker {0} ran out of memory\n  at {1}", "Worker {0} ran out of heap memory"),
    ]
    rng = random.Random(4)
    rows = []
    cause_by_message = {}
    for run in range(180):
        cause = rng.choice(causes)
        for template in (
            cause[0],
            rng.choice(causes)[1] if run % 10 == 0 else cause[1],
        ):
            message = template.format(
                rng.randrange(999), rng.choice(["orders", "depots", "coupons"])
            )
            cause_by_message[message] = next(
                candidate for candidate in causes if template in candidate
            )
            rows.append(
                (len(rows), f"r{run}", "nb", "FAILED", None, None, None, message)
            )
    actual = collect_dicts(
        cluster_errors(
            make_df(spark, "execution_log", rows), make_df(spark, "notebook_exits", [])
        )
    )
    pairs = {
        (row["cluster_id"], cause_by_message[row["error_message"]]) for row in actual
    }
    assert len(pairs) == len(dict(pairs)) == len(causes)
    assert sum(row["failures"] for row in actual) == len(rows)


def test_cooccurring_messages_are_linked_despite_unrelated_messages_in_same_runs(spark):
    # Synthetic messages. Four unrelated ones rank between the related pair but co-occur too rarely to link to either.
    runs_by_message = {"disk full": range(6), "quota exceeded": range(9)}
    for index, unrelated_message in enumerate(["alpha", "beta", "gamma", "delta"], 1):
        runs_by_message[unrelated_message] = [
            0,
            1,
            *range(100 * index, 100 * index + 5),
        ]
    failures = [
        (run, message)
        for message, run_ids in runs_by_message.items()
        for run in run_ids
    ]
    rows = [
        (i, f"r{run}", "nb", "FAILED", None, None, None, message)
        for i, (run, message) in enumerate(failures)
    ]
    actual = collect_dicts(
        cluster_errors(
            make_df(spark, "execution_log", rows), make_df(spark, "notebook_exits", [])
        )
    )
    expected = {message: message for message in runs_by_message} | {
        "disk full": "quota exceeded"
    }
    assert {row["error_message"]: row["cluster_label"] for row in actual} == expected


def run_query_on_tables(spark, data_dir, query, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return query(spark, str(data_dir))


def test_clustering_separates_indented_causes_and_groups_translations_without_cooccurrence(
    spark, tmp_path
):
    # Synthetic messages. Only the last three co-occur in a run.
    stack_frames = "".join(f"\n\tat step_{name} line 7" for name in "abcdefgh")
    causes = [
        [
            "Job failed:\n  disk full",
            "Job failed:\n  disk full\n\tat a.B.c(B.java:7)\n\t... 3 more",
        ],
        [
            "Job failed:\n  at least one quota is gone",
            "Job failed:\n  at least one quota is gone" + stack_frames,
        ],
        [
            "Access denied for folder /a",
            "Zugriff verweigert für Ordner /b",
            "Accès refusé au dossier /c",
        ],
        ["Lease lost", "租约丢失", "Аренда потеряна"],
    ]
    isolated = [
        (f"own {message}", message) for cause in causes[:3] for message in cause
    ]
    cooccurring = [(f"r{run}", message) for run in range(5) for message in causes[3]]
    rows = [
        (i, run, "nb", "FAILED", None, None, None, message)
        for i, (run, message) in enumerate(isolated + cooccurring)
    ]
    actual = collect_dicts(
        run_query_on_tables(
            spark,
            tmp_path,
            error_message_clusters,
            execution_log=rows,
            notebook_exits=[],
        )
    )
    clusters = group_rows(actual, lambda row: row["cluster_id"]).values()
    assert sorted(
        sorted(row["error_message"] for row in cluster) for cluster in clusters
    ) == sorted(map(sorted, causes))


def test_renames_are_detected_across_scans_and_partition_folders(spark, tmp_path):
    def make_scan_record(path, week, *columns):
        scan_ts = JUNE + timedelta(weeks=week)
        shared_columns = [("id", "bigint", 0), ("day", "date", 0)]
        return (
            path,
            scan_ts,
            1,
            scan_ts,
            100,
            [shared_columns[0], *columns[:1], shared_columns[1], *columns[1:]],
        )

    rows = [
        make_scan_record("a/file.csv", 0, ("qty", "int", 5)),
        make_scan_record("a/file.csv", 1, ("quantity", "int", 5)),
    ]
    rows += [
        make_scan_record("t/d=1/x.csv", 0, ("addr", "string", 0)),
        make_scan_record("t/d=2/x.csv", 0, ("address", "string", 0)),
    ]
    rows += [make_scan_record("u/1.csv", 0, ("note", "string", 90), ("z", "int", 0))]
    dropped_and_added = [
        ("id", "bigint", 0),
        ("day", "date", 0),
        ("z", "int", 0),
        ("tax", "double", 0),
    ]
    rows += [("u/2.csv", JUNE, 1, JUNE, 100, dropped_and_added)]
    matches = run_query_on_tables(
        spark, tmp_path, column_rename_matching, scan_records=rows
    ).filter("is_match")
    assert_same_rows(
        matches.select("old_name", "new_name"),
        [("qty", "quantity"), ("addr", "address")],
    )


@pytest.mark.query("error_message_clusters")
def test_every_failure_is_in_one_cluster(result, data_dir):
    failed_runs = [
        row
        for row in read_table_rows(data_dir, "execution_log")
        if row["status"] == "FAILED"
    ]
    failed_exit_ids = {
        row["exit_id"]
        for row in read_table_rows(data_dir, "notebook_exits")
        if row["status"] == "FAILED"
    }
    actual = collect_dicts(result)
    cluster_sizes = {row["cluster_id"]: row["cluster_failures"] for row in actual}
    assert (
        sum(cluster_sizes.values())
        == sum(row["failures"] for row in actual)
        == len(failed_runs) + len(failed_exit_ids)
    )
    assert len({row["error_message"] for row in actual}) == len(actual)


def test_renames_are_distinguished_from_dropped_and_added_columns(spark):
    rng = random.Random(5)
    records = []
    renames = set()

    def make_random_column():
        name = "".join(rng.choices("abcdefghijklmnop", k=8))
        return (
            name,
            rng.choice(["int", "string", "date", "double"]),
            rng.choice([0, 0, 20, 70]),
        )

    for table_id in range(90):
        old_columns = [make_random_column() for _ in range(12)]
        new_columns = list(old_columns)
        position = rng.randrange(11)
        name, *stats = new_columns.pop(position)
        if table_id % 3:
            new_columns.insert(
                position,
                (
                    f"{name}_v2" if table_id % 3 == 1 else make_random_column()[0],
                    *stats,
                ),
            )
            renames.add((name, new_columns[position][0]))
        else:
            new_columns.append(make_random_column())
        for day, columns in enumerate(
            [old_columns, old_columns, new_columns, new_columns]
        ):
            records.append(
                (f"t{table_id}/{day}.csv", JUNE, 1, JUNE + timedelta(day), 100, columns)
            )
    matches_df = match_renamed_columns(make_df(spark, "scan_records", records)).filter(
        "is_match"
    )
    matches = {(row.old_name, row.new_name) for row in matches_df.collect()}
    assert len(matches & renames) >= 0.95 * max(len(matches), len(renames))


@pytest.mark.parametrize(
    ("renames", "expected"),
    [
        ({"qty": "amount", "AMOUNT": "units"}, {"Units": 1, "a.b": 9}),
        ({"qty": "amount", "amount": "qty"}, {"amount": 1, "Units": None, "a.b": 9}),
    ],
    ids=["chain", "there and back"],
)
def test_renamed_columns_are_coalesced(spark, renames, expected):
    df = make_df(
        spark, "Qty int, amount int, Units int, `a.b` int", [(1, None, None, 9)]
    )
    assert collect_dicts(apply_renames(df, renames)) == [expected]
