"""Tests for physical plan properties that determine whether jobs scale to much larger tables."""

import re

import pytest
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from lakescope.operators.drift import find_outlier_files
from lakescope.operators.joins import apply_with_skew_handling, lookup
from lakescope.plans import catalog
from lakescope.sources import files
from lakescope.sources.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan, settings


@pytest.fixture
def plan(spark, awkward_dir):
    def get_query_plan(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_executed_plan(catalog()[name](spark, awkward_dir))

    return get_query_plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("rescan_plan", "column_stats"),
        ("schema_mismatch_folders", "column_type"),
        ("folder_schema_drift", "null_count"),
        ("ledger_as_of_join", "remark"),
        ("run_concurrency", "error_message"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unread):
    read_schemas = re.findall("ReadSchema: (.*)", plan(name))
    assert read_schemas and unread not in "".join(read_schemas)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("file_path_facts", 0),
        ("scd2_load_preview", 1),
        ("scd2_point_in_time", 1),
        ("rescan_plan", 1),
        ("folder_schema_outliers", 4),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange") == shuffles


def test_is_current_filter_is_pushed_down(plan):
    assert "EqualTo(is_current,true)" in plan("scd2_current_rows")


@pytest.mark.parametrize("name", ["schema_mismatch_folders"])
def test_fingerprints_are_computed_per_schema_not_per_file(plan, name):
    assert "Exchange" in plan(name).partition("sha2(")[2]


@pytest.mark.parametrize("name", ["registry_key_check"])
def test_joins_do_not_shuffle_file_contents(spark, awkward_dir, monkeypatch, name):
    inputs = []
    monkeypatch.setattr(files, "spread", lambda df, by: inputs.append(df) or df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        catalog()[name](spark, awkward_dir)
        plans_above_scan = [
            get_executed_plan(df).partition("FileScan")[0] for df in inputs
        ]
    assert len(inputs) > 1 and not any("Exchange" in plan for plan in plans_above_scan)


def test_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined)


def test_skew_handling_colocates_rows_by_key_except_hot_keys(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 5 = 0, null, id % 1000)")
    )
    partitioned = apply_with_skew_handling(
        df, ["key"], lambda subset: subset.withColumn("task", spark_partition_id())
    )
    key_stats = partitioned.groupBy("key").agg(count("*"), count_distinct("task"))
    assert_same_rows(
        key_stats,
        [(None, 12_000, 8), *[(key, 60, 1) for key in range(1000) if key % 5]],
    )


@pytest.mark.parametrize(("size", "tasks"), [(100, 1), (95_000, 10), (500_000, 24)])
def test_skew_handling_scales_partitions_with_row_count(spark, size, tasks):
    assert (
        apply_with_skew_handling(
            spark.range(size), ["id"], lambda subset: subset
        ).rdd.getNumPartitions()
        == tasks
    )


def test_schema_outlier_detection_uses_skew_join_for_hot_folder(spark):
    records = spark.range(60_000, numPartitions=8).selectExpr(
        "timestamp_ntz'2025-06-01' as scan_ts",
        "concat(if(id % 5 = 0, 0, id % 1000), '/', id) as file_path",
        "array(named_struct('column_name', if(id = 5, 'qty', 'id'))) as column_stats",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        outliers = find_outlier_files(records).drop("scan_ts")
        assert outliers.collect() == [("0/5", "0", ["id"], ["qty"], 11_999)]
        assert "ShuffledHashJoin(skew=true)" in get_executed_plan(outliers)
