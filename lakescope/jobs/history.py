"""A stored SCD Type 2 history table and the jobs that update it. Each job is a single commit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lakescope.functions.times import OPEN_END, moment, utc_time
from lakescope.operators import history, scd2
from lakescope.operators.numbering import max_used_id, assign_sequential_ids
from lakescope.operators.scd2 import PRODUCTS, Dimension, LoadResult
from lakescope.session import materialize_with_cleanup, temporary_pins
from lakescope.sources.stored import CommitMetadata, StoredTable, View, store

# The partition that holds current rows. Expired rows are partitioned by the commit version that expired them.
_CURRENT_PARTITION = 0


class HistoryTable:
    """An SCD Type 2 table that partitions expired rows separately, so loads neither read nor rewrite them.

    Until the first write to `location`, the history is the `seed`, or empty if there is none. If `name` is given,
    the latest table state is exposed as a SQL view with that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dimension: Dimension = PRODUCTS,
        seed: DataFrame | None = None,
        name: str | None = None,
    ):
        self._spark, self._dimension = spark, dimension
        self._table = StoredTable(spark, location, view=View(name) if name else None)
        self._seed = (
            None
            if seed is None or self._table.exists
            else seed.select(dimension.history_columns)
        )

    def create_if_absent(self) -> HistoryTable:
        """Write the seed unchanged. If this is not called, the first job writes the seed along with its changes."""
        return self if self._seed is None else self._replace(self._seed, highest=0)

    def read(self) -> DataFrame:
        """Return all versions, current and expired."""
        return self._table.read() if self._seed is None else self._seed

    def current(self) -> DataFrame:
        """Return the current versions without scanning the expired ones."""
        return (
            self._table.read([str(_CURRENT_PARTITION)])
            if self._seed is None
            else self._seed.filter("is_current")
        )

    @property
    def snapshots(self) -> list[datetime]:
        """The snapshot timestamps of the basic loads applied to this history."""
        return [
            datetime.fromisoformat(text)
            for text in self._table.notes.get("snapshots", [])
        ]

    def load(self, source_df: DataFrame, load_time: datetime | str) -> HistoryTable:
        """Run `scd2.apply_basic_loads` on one snapshot, unless `load_time` has already been loaded."""
        return self._load_new(
            source_df.withColumn("snapshot_ts", moment(load_time)),
            [utc_time(load_time)],
        )

    def replay(self, snapshots_df: DataFrame) -> HistoryTable:
        """Load pending snapshots in `snapshot_ts` order."""
        return self._load_new(
            snapshots_df,
            [ts for (ts,) in snapshots_df.select("snapshot_ts").distinct().collect()],
        )

    def load_validated(
        self, source_df: DataFrame, load_time: datetime | str
    ) -> DataFrame:
        """Run `scd2.apply_validated_load` and return the rejected source rows, which are stored under `rejected`."""
        self._start_empty_like(source_df)
        rejected_table = StoredTable(self._spark, f"{self._table.location}/rejected")
        partition = str(utc_time(load_time))
        with temporary_pins(self._spark):
            result = scd2.apply_validated_load(
                self.current(), source_df, self._dimension, load_time
            )
            rejected_table.write(
                result.rejected.withColumn("load_time", moment(load_time)), partition
            )
            self._apply(result, self._highest_key())
        return rejected_table.read([partition])

    def load_full(self, source_df: DataFrame, load_time: datetime | str) -> DataFrame:
        """Run `scd2.apply_full_load` and return the full history with each row's `load_action`.

        The action is `inserted`, `replaced`, `deleted` or `untouched`.
        """
        return materialize_with_cleanup(
            self._spark, lambda: self._load_full(source_df, load_time)
        )

    def roll_back(self, restore_point: datetime | str) -> HistoryTable:
        """Roll back the loads after `restore_point` so they can be rerun. Their surrogate keys are not reused."""
        retained_snapshots = [
            ts.isoformat() for ts in self.snapshots if ts <= utc_time(restore_point)
        ]
        return self._replace(
            history.roll_back_history(self.read(), restore_point),
            self._highest_key(),
            {"snapshots": retained_snapshots},
        )

    def repair(self) -> HistoryTable:
        """Overwrite the history with the result of `history.repair_history`."""
        return self._replace(
            history.repair_history(self.read(), self._dimension), self._highest_key()
        )

    def rekey(self) -> DataFrame:
        """Reassign the surrogate keys and return every version with its old and new key.

        The mapping is written first, under `key_mappings`, so fact table foreign keys can always be remapped.
        """
        mapping_df = store(
            history.reassign_surrogate_keys(self.read()),
            f"{self._table.location}/key_mappings/{self._table.version}",
        )
        self._replace(mapping_df, highest=0)
        return mapping_df

    def _start_empty_like(self, source_df: DataFrame) -> None:
        """Create an empty seed with the source's column types if neither a stored table nor a seed exists."""
        if self._seed is None and not self._table.exists:
            open_end = moment(OPEN_END)
            key = lit(0).cast("bigint")
            scd2_cols = {
                "surrogate_key": key,
                "valid_from": open_end,
                "valid_to": open_end,
                "is_current": lit(True),
            }
            self._seed = (
                source_df.limit(0)
                .withColumns(scd2_cols)
                .select(self._dimension.history_columns)
            )

    def _load_full(self, source_df: DataFrame, load_time: datetime | str) -> DataFrame:
        self._start_empty_like(source_df)
        historical_df = self.read().filter("not is_current")
        max_key = self._highest_key()
        result = scd2.apply_full_load(
            self.current(), source_df, self._dimension, load_time
        )
        new_keys = self._apply(result, max_key)
        is_new = (
            col("surrogate_key").between(new_keys[0], new_keys[-1])
            if new_keys
            else lit(False)
        )
        action = when(is_new, "inserted").otherwise("untouched")
        expired_df = scd2.classify_expired_rows(
            result.kept.filter("not is_current"), source_df, self._dimension
        )
        return (
            historical_df.unionByName(self.current())
            .withColumn("load_action", action)
            .unionByName(expired_df)
        )

    def _load_new(
        self, snapshots_df: DataFrame, snapshot_times: list[datetime]
    ) -> HistoryTable:
        self._start_empty_like(snapshots_df)
        loaded = self.snapshots
        if not (pending := sorted(set(snapshot_times) - set(loaded))):
            return self.create_if_absent()
        if loaded and pending[0] < loaded[-1]:
            raise ValueError(
                f"the snapshot of {pending[0]} is older than the last load; roll back to before it"
            )
        with temporary_pins(self._spark):
            backlog_df = snapshots_df.filter(col("snapshot_ts") >= moment(pending[0]))
            result = scd2.apply_basic_loads(self.current(), backlog_df, self._dimension)
            metadata = {"snapshots": [ts.isoformat() for ts in loaded + pending]}
            self._apply(result, self._highest_key(), metadata)
        return self

    def _highest_key(self) -> int:
        if self._seed is not None:
            return self._seed.agg(max_used_id("surrogate_key")).first()[0]
        return self._table.notes.get("highest_key", 0)

    def _apply(
        self, result: LoadResult, highest: int, metadata: CommitMetadata | None = None
    ) -> range:
        """Commit a load result and return the surrogate keys of the inserted rows."""
        inserted_df, new_keys = assign_sequential_ids(
            result.inserted.drop("surrogate_key"), "surrogate_key", highest, self.read()
        )
        merged_df = result.kept.unionByName(inserted_df)
        if self._seed is not None:
            merged_df = merged_df.unionByName(self._seed.filter("not is_current"))
        self._commit(merged_df, [str(_CURRENT_PARTITION)], highest, metadata)
        return new_keys

    def _replace(
        self, df: DataFrame, highest: int, metadata: CommitMetadata | None = None
    ) -> HistoryTable:
        return self._commit(df, self._table.parts, highest, metadata)

    def _commit(
        self,
        df: DataFrame,
        partitions_to_drop: list[str],
        highest: int,
        metadata: CommitMetadata | None,
    ) -> HistoryTable:
        partition = when(col("is_current"), _CURRENT_PARTITION).otherwise(
            self._table.version + 1
        )
        metadata = {
            **(metadata or {}),
            "highest_key": max_used_id("surrogate_key", highest),
        }
        self._table.write(
            df.select(self._dimension.history_columns),
            partition,
            partitions_to_drop,
            metadata,
        )
        self._seed = None
        return self
