"""Operations on a directory tree stored as an adjacency list, where each entry references its parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    zeroifnull,
)

from lakescope.operators.joins import lookup
from lakescope.session import materialize

JUMPS_PER_PASS = 4


def resolve_folder_lineage(folders: DataFrame) -> DataFrame:
    """Return (entry_id, lineage) for folders reachable from a root; `lineage` lists IDs from folder to root.

    Uses pointer jumping: each pass multiplies the resolved path length, so two passes cover 25 levels and five
    cover over 3000. Orphans are dropped, and cycles are discarded once a pass resolves no new folder to a root.
    """
    paths = folders.select(
        "entry_id", array("entry_id").alias("lineage"), col("parent_id").alias("next")
    )
    is_rooted = col("next").isNull()
    previous_rooted_count = -1
    while True:
        ancestors = paths.toDF("next", "upper_lineage", "upper_next")
        pending = paths.filter(~is_rooted)
        for _ in range(JUMPS_PER_PASS):
            pending = (
                lookup(pending, ancestors, ["next"])
                .filter(is_rooted | col("upper_lineage").isNotNull())
                .select(
                    "entry_id",
                    coalesce(concat("lineage", "upper_lineage"), "lineage"),
                    "upper_next",
                )
                .toDF(*paths.columns)
            )
        progress = Observation()
        counts = count_if(is_rooted).alias("rooted"), count("next").alias("moving")
        paths = materialize(
            paths.filter(is_rooted).unionByName(pending).observe(progress, *counts)
        )
        if (
            not progress.get["moving"]
            or progress.get["rooted"] == previous_rooted_count
        ):
            return paths.filter(is_rooted).drop("next")
        previous_rooted_count = progress.get["rooted"]


def _files(entries: DataFrame) -> DataFrame:
    return entries.filter(col("is_file") & ~col("is_dir"))


class DirectoryWalk:
    """A directory traversal from the roots that skips the contents of folders with a `list_error`."""

    def __init__(self, entries: DataFrame, recursive: bool = True):
        self._entries = entries
        self._recursive = recursive
        listable = entries.filter(col("is_dir") & col("list_error").isNull())
        listed = resolve_folder_lineage(
            listable if recursive else listable.filter(col("parent_id").isNull())
        )
        self._listed = listed.select(
            col("entry_id").alias("parent_id"), size("lineage").alias("depth")
        )

    def files(self) -> DataFrame:
        """Return the files reached by the traversal; `depth` is 1 for files directly under a root."""
        return lookup(
            _files(self._entries), self._listed, ["parent_id"], "inner"
        ).select(
            "entry_id",
            col("entry_name").alias("file_name"),
            col("entry_path").alias("file_path"),
            col("size_bytes").alias("file_size_bytes"),
            "depth",
        )

    def failures(self) -> DataFrame:
        """Return the folders that the traversal reached but failed to list."""
        failed_folders = self._entries.filter(
            col("is_dir") & col("list_error").isNotNull()
        )
        was_attempted = col("parent_id").isNull() | (
            lit(self._recursive) & col("depth").isNotNull()
        )
        attempted = lookup(failed_folders, self._listed, ["parent_id"]).filter(
            was_attempted
        )
        return attempted.select("entry_id", "entry_path", "list_error")


def compute_subtree_sizes(entries: DataFrame) -> DataFrame:
    """Roll up folder count, file count, bytes and latest file modification time for each rooted folder's subtree.

    Files are pre-aggregated per folder, so only folder rows are exploded by ancestor.
    """
    folders = entries.filter("is_dir")
    direct_file_stats = (
        _files(entries)
        .groupBy(col("parent_id").alias("entry_id"))
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("modified_at").alias("newest"),
        )
    )
    totals = (
        resolve_folder_lineage(folders)
        .join(direct_file_stats, "entry_id", "left")
        .select("*", explode("lineage").alias("ancestor"))
        .groupBy(col("ancestor").alias("entry_id"))
        .agg(
            (F.min(size("lineage")) - 1).alias("depth"),
            (count("*") - 1).alias("folder_count"),
            zeroifnull(F.sum("files")).alias("file_count"),
            zeroifnull(F.sum("bytes")).alias("total_bytes"),
            F.max("newest").alias("newest_file_at"),
        )
    )
    return folders.select("entry_id", "entry_path").join(totals, "entry_id")
