"""Incrementally update a feed's null profile as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year
from pyspark.sql.streaming import DataStreamWriter

from lakescope.operators.profile import Columns, with_null_pct
from lakescope.session import materialize
from lakescope.sources.stored import StoredTable
from lakescope.streaming.batches import Batch, for_each_batch


def track_nulls(
    stream_df: DataFrame, location: str, event_time_col: str, loaded_at_col: str
) -> DataStreamWriter:
    """Upsert row and null counts per `event_date` and column. Streaming state holds one row per calendar day."""
    columns = Columns(stream_df)
    daily_counts_df = columns.rows.groupBy(
        columns.slot(event_time_col).cast("date").alias("event_date")
    ).agg(
        *columns.null_counts(),
        F.max(columns.slot(loaded_at_col)).alias("last_loaded_at"),
    )
    profile_df = with_null_pct(
        columns.per_column(daily_counts_df, "null_count")
    ).select(
        "event_date",
        "column_name",
        "row_count",
        "null_count",
        "null_pct",
        "last_loaded_at",
    )

    def upsert_batch(batch: Batch) -> None:
        table = StoredTable(stream_df.sparkSession, location)
        # Materialize so that state is updated only once per micro-batch, even if the upsert reads it multiple times.
        table.upsert(
            materialize(batch.rows), ["event_date", "column_name"], year("event_date")
        )

    return for_each_batch(profile_df, location, upsert_batch, "update")
