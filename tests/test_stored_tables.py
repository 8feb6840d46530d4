import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakescope import session
from lakescope.sources import stored
from lakescope.sources.exports import append_to_database
from lakescope.sources.folded import MergeOnReadTable
from lakescope.sources.stored import StoredTable, View
from tests.helpers import assert_same_rows, make_df, stopped_at_commit


def test_interrupted_commit_preserves_previous_rows_and_metadata(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(
        spark.range(3), notes={"top": F.max("id"), "by": "first"}
    )
    with stopped_at_commit(1):
        table.replace(spark.range(9), notes={"top": F.max("id")})
    reopened = StoredTable(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.notes) == (3, {"top": 2, "by": "first"})


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    stale_writer = StoredTable(spark, str(tmp_path))
    StoredTable(spark, str(tmp_path)).append(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert StoredTable(spark, str(tmp_path)).read().count() == 2


def test_latest_version_is_resolved_and_compaction_preserves_rows(spark, tmp_path):
    for version in range(1, 8):
        assert (
            StoredTable(spark, str(tmp_path))
            .append(spark.range(version, numPartitions=1))
            .version
            == version
        )
    table = StoredTable(spark, str(tmp_path)).compact()
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        table.compact().version,
    ) == (28, 1, 8)


def test_small_merge_writes_only_changed_keys_and_parts_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "PARTS_PER_GENERATION", 3)
    table = MergeOnReadTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.merge_in(spark.range(10_000).withColumn("n", lit(1)))
    sparse_updates_df = spark.range(0, 10_000, 1000).withColumn("n", lit(1))
    (base_dir,) = table.folders()
    base_dir_after_merge, delta_dir = table.merge_in(sparse_updates_df).folders()
    assert (base_dir_after_merge, spark.read.parquet(delta_dir).count()) == (
        base_dir,
        10,
    )
    assert [len(table.merge_in(sparse_updates_df).parts) for _ in range(7)] == [
        1,
        2,
        3,
        2,
        3,
        4,
        1,
    ]
    assert_same_rows(
        table.merge_in(sparse_updates_df).read().groupBy("n").count(),
        [(1, 9990), (10, 10)],
    )


def test_catalog_view_reflects_latest_commit(spark, tmp_path):
    def make_input_df(row_count):
        return spark.range(row_count).withColumn("hidden", lit(0))

    table = StoredTable(spark, str(tmp_path), view=View("followed", ["id"])).replace(
        make_input_df(0), col("id")
    )
    assert spark.sql("select * from followed").collect() == []
    table.append(make_input_df(1)).append(make_input_df(2))
    assert_same_rows(
        spark.newSession().sql("select * from followed"), [(0,), (0,), (1,)]
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="not the schema"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1)).append(
            spark.range(1).toDF("other")
        )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def upsert(*rows):
        changes_df = make_df(spark, "area string, id int, value int", rows)
        return StoredTable(spark, str(tmp_path)).upsert(
            changes_df, ["area", "id"], col("area")
        )

    before = upsert(("a/b", 1, 0), (None, 1, 0), (None, None, 0), ("c", 1, 0))
    after = upsert((None, None, 1), ("a/b", 2, 1))
    assert before.folders(["c"]) == after.folders(["c"]) != []
    assert_same_rows(
        after.read(),
        [("a/b", 1, 0), ("a/b", 2, 1), (None, 1, 0), (None, None, 1), ("c", 1, 0)],
    )


def test_checkpoints_use_shared_directory_and_only_temporary_ones_are_removed(spark):
    persistent_file = session.materialize(spark.range(1)).inputFiles()[0]
    with session.temporary_pins(spark):
        (temporary_file,) = session.run_concurrently(
            spark, lambda: session.materialize(spark.range(1)).inputFiles()[0]
        )
    assert spark.conf.get("spark.checkpoint.dir") in persistent_file
    assert [
        os.path.exists(urlparse(file).path)
        for file in (persistent_file, temporary_file)
    ] == [True, False]


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        session.get_shared_folder(spark)


def test_jdbc_export_uses_append_mode(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, *args, mode, properties: calls.append((*args, mode)),
    )
    append_to_database(spark.range(1), "jdbc:made-up", "run_log")
    assert calls == [("jdbc:made-up", "run_log", "append")]
