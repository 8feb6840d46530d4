"""Incremental profiling for a table that is loaded monthly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakescope.functions.times import moment
from lakescope.operators.profile import build_cumulative_profile, build_monthly_sketches
from lakescope.sources.stored import StoredTable


class IncrementalProfile:
    """Stores counts and a fixed-size sketch per month and column to avoid rescanning earlier months."""

    def __init__(self, spark: SparkSession, location: str, loaded_at_col: str):
        self._state = StoredTable(spark, location)
        self._loaded_at = loaded_at_col

    def add_months(self, df: DataFrame) -> IncrementalProfile:
        """Profile one or more months. `df` must contain all their rows, as existing months are overwritten."""
        self._state.write(
            build_monthly_sketches(df, self._loaded_at), col("load_month")
        )
        return self

    def catch_up(self, df: DataFrame) -> IncrementalProfile:
        """Profile only the rows from the latest stored month onward, since that month may have been incomplete."""
        months = [
            partition for partition in self._state.parts if partition[0].isdigit()
        ]
        return self.add_months(
            df.filter(df[self._loaded_at] >= moment(max(months))) if months else df
        )

    def read(self) -> DataFrame:
        """Return the cumulative profile of each column as of the end of each month."""
        return build_cumulative_profile(self._state.read())
