"""Merge-on-read tables, where merge cost scales with the size of the changes rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lakescope.sources.stored import CommitMetadata, StoredTable


class MergeOnReadTable(StoredTable):
    """A table that combines rows per key with `merge_fn`, whose result must not depend on how rows are batched.

    A merge only combines and appends the incoming changes. Parts are merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location)
        self._fold = merge_fn

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        parts = self.parts if parts is None else list(parts)
        return (
            self._fold(super().read(parts)) if len(parts) > 1 else super().read(parts)
        )

    def merge_in(
        self, changes_df: DataFrame, notes: CommitMetadata | None = None
    ) -> MergeOnReadTable:
        return self.append(self._fold(changes_df), notes)
