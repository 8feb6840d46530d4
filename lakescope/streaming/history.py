"""Build an SCD Type 2 history from snapshot rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    equal_null,
    get,
    inline,
    lag,
    lead,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakescope.functions.times import OPEN_END, moment
from lakescope.operators.numbering import assign_sequential_ids
from lakescope.operators.scd2 import Dimension
from lakescope.sources.folded import MergeOnReadTable
from lakescope.streaming.batches import Batch, for_each_batch


def open_streaming_history_table(
    spark: SparkSession, location: str, dimension: Dimension
) -> MergeOnReadTable:
    """Open the history table. Each version lists its snapshots in `seen_in`, so late rows can split or merge versions.

    Each snapshot record has a unique `sighting_id`, and a version's surrogate key is the ID of its earliest record.
    """
    return MergeOnReadTable(
        spark, location, lambda records_df: _build_versions(records_df, dimension)
    )


def build_history(
    snapshots_df: DataFrame, location: str, dimension: Dimension
) -> DataStreamWriter:
    """Merge snapshot rows into the streaming history table, keeping the greatest value per key and `snapshot_ts`."""

    def merge_batch(batch: Batch) -> None:
        table = open_streaming_history_table(
            snapshots_df.sparkSession, location, dimension
        )
        if batch.is_new_to(table):
            deduplicated_df = batch.rows.groupBy(*dimension.keys, "snapshot_ts").agg(
                _greatest_value(dimension)
            )
            numbered_df, id_range = assign_sequential_ids(
                deduplicated_df, "sighting_id", table.notes.get("highest_key", 0)
            )
            seen_in = array(struct("snapshot_ts", "sighting_id")).alias("seen_in")
            commit_metadata = {**batch.receipt, "highest_key": id_range.stop - 1}
            table.merge_in(
                numbered_df.select(*dimension.keys, "value.*", seen_in), commit_metadata
            )

    return for_each_batch(snapshots_df, location, merge_batch)


def _greatest_value(dimension: Dimension) -> Column:
    """Return the max of the tracked columns as a struct. A single column is aggregated directly to avoid a sort."""
    first_col, *other_cols = dimension.tracked
    max_value = (
        F.max(struct(first_col, *other_cols))
        if other_cols
        else struct(F.max(first_col).alias(first_col))
    )
    return max_value.alias("value")


def _build_versions(records_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD2 versions from the `seen_in` snapshots in one shuffle. A key has at most two rows per snapshot."""
    key_window = Window.partitionBy(*dimension.keys)
    snapshot_window = key_window.orderBy("snapshot_ts")
    is_change = ~equal_null("value", lag("value").over(snapshot_window))
    seen_in = sort_array(collect_list(struct("snapshot_ts", "sighting_id")))
    next_valid_from = lead("valid_from").over(key_window.orderBy("valid_from"))
    return (
        records_df.repartition(*dimension.keys)
        .select(*dimension.columns, inline("seen_in"))
        .groupBy(*dimension.keys, "snapshot_ts")
        .agg(_greatest_value(dimension), F.min("sighting_id").alias("sighting_id"))
        .withColumn("start", when(is_change, col("snapshot_ts")))
        .withColumn("valid_from", F.max("start").over(snapshot_window))
        .groupBy(*dimension.keys, "valid_from", "value")
        .agg(seen_in.alias("seen_in"))
        .select(
            get("seen_in", 0).sighting_id.alias("surrogate_key"),
            *dimension.keys,
            "value.*",
            "valid_from",
            coalesce(next_valid_from, moment(OPEN_END)).alias("valid_to"),
            next_valid_from.isNull().alias("is_current"),
            "seen_in",
        )
    )
