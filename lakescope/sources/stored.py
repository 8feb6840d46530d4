"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes each change to a new directory. A small commit file, renamed into place afterwards, lists the
directories that make up the table. Nothing is overwritten or deleted, so readers of earlier versions are
unaffected and the table can be rewritten from its own rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, equal_null, lit
from pyspark.sql.types import StructType

from lakescope.sources.hadoop import HadoopFiles

# Metadata committed with the data: JSON values, or aggregate expressions observed during the write.
CommitMetadata = dict[str, Any]

_log = logging.getLogger(__name__)

# Compact this many appended parts of one generation into one part of the next, keeping the part count logarithmic.
PARTS_PER_GENERATION = 8

_PARTITION_COLUMN = "stored_part"
# The value that Spark uses in the directory name when the partition column is null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class View(NamedTuple):
    """A catalog view's name and the columns it exposes (all by default)."""

    name: str
    columns: Sequence[str] = ()


class StoredTable:
    """A table of named, individually replaceable parts, with metadata (`notes`) committed alongside them.

    An instance sees the latest version as of its creation, plus its own commits. After a concurrent commit by
    another writer, its next commit raises `FileExistsError` to prevent a lost update. If `view` is given, a
    catalog view of that name is kept in sync with the instance's version, so the table can be queried with SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        view: View | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._view = view
        self._files = HadoopFiles(spark, location)
        self._state = {
            "version": 0,
            "format": file_format,
            "schema": None,
            "parts": {},
            "notes": {},
        }
        self.refresh()

    def refresh(self) -> StoredTable:
        """Load the latest version, including commits from other writers."""
        if (latest := self._latest_version()) > self.version:
            self._state = json.loads(self._files.read_text(self._commit_file(latest)))
            self._replace_view()
        return self

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        return list(self._state["parts"])

    @property
    def notes(self) -> CommitMetadata:
        return self._state["notes"]

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return this version's data directories. Other directories under `data` belong to earlier versions."""
        part_dirs = self._state["parts"]
        return [
            f"{self.location}/{part_dirs[part]}"
            for part in (part_dirs if parts is None else parts)
            if part in part_dirs
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts, ignoring any that do not exist."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.location}")
        return self._load(
            self.folders(parts), StructType.fromJson(self._state["schema"])
        )

    def create_if_absent(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> StoredTable:
        return self if self.exists else self.replace(rows, notes=notes)

    def replace(
        self,
        rows: DataFrame,
        part: Column | str = "all",
        notes: CommitMetadata | None = None,
    ) -> StoredTable:
        """Replace the table's entire contents with `rows`."""
        return self.write(rows, part, dropping=self.parts, notes=notes)

    def append(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> StoredTable:
        """Append `rows` as a new part. Small parts are periodically compacted in separate commits."""
        self.write(rows, f"added-0-{self.version + 1}", notes=notes)
        generation = 0
        # On a commit conflict with another writer, leave compaction to the next append.
        with suppress(FileExistsError):
            while (
                len(generation_parts := self._added(f"{generation}-"))
                >= PARTS_PER_GENERATION
            ):
                generation += 1
                self._gather(generation_parts, generation)
        return self

    def compact(self) -> StoredTable:
        """Compact all appended parts into a single part with well-sized files."""
        appended_parts = self._added()
        return (
            self._gather(
                appended_parts,
                1 + max(int(part.split("-")[1]) for part in appended_parts),
            )
            if len(appended_parts) > 1
            else self
        )

    def write(
        self,
        rows: DataFrame,
        part: Column | str,
        dropping: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> StoredTable:
        """Commit `rows` as a single named part, or partition them into parts if `part` is an expression.

        Existing parts with the same names are replaced. Parts in `dropping` are removed even if they get no new rows.
        """
        dropped_parts = set(dropping)
        schema = rows.schema.toNullable()
        retained_parts = {
            name: directory
            for name, directory in self._state["parts"].items()
            if name not in dropped_parts
        }
        if (
            retained_parts
            and schema.simpleString()
            != StructType.fromJson(self._state["schema"]).simpleString()
        ):
            raise ValueError(
                f"{schema.simpleString()} is not the schema of the table at {self.location}"
            )

        notes, observation = {**self.notes, **(notes or {})}, Observation()
        aggregates = [
            value.alias(name)
            for name, value in notes.items()
            if isinstance(value, Column)
        ]
        new_parts = self._save(
            rows.observe(observation, *aggregates) if aggregates else rows, part
        )
        state = {
            **self._state,
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "parts": {**retained_parts, **new_parts},
            "notes": {**notes, **observation.get} if aggregates else notes,
        }
        with self._files.publish(
            self._commit_file(state["version"]), replace=False
        ) as out:
            out.write(json.dumps(state).encode())
        self._state = state
        self._replace_view()
        _log.info(
            "Committed version %d of the table at %s", self.version, self.location
        )
        return self

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], part: Column
    ) -> StoredTable:
        """Upsert `changes_df` by `keys`, rewriting only the affected parts.

        `part` must depend only on the keys and have low cardinality (e.g. a year). `changes_df` is read multiple times.
        """
        merged_df, affected_parts = changes_df, []
        if self.parts:
            part_names_df = changes_df.select(
                coalesce(part.cast("string"), lit(_NULL_PARTITION_VALUE))
            ).distinct()
            affected_parts = [name for (name,) in part_names_df.collect()]
            join_conditions = [
                equal_null(f"stored.{key}", f"new.{key}") for key in keys
            ]
            unchanged_df = (
                self.read(affected_parts)
                .alias("stored")
                .join(changes_df.alias("new"), join_conditions, "left_anti")
            )
            merged_df = unchanged_df.unionByName(changes_df)
        # Rebalance so that tasks do not each write a small file to every part.
        return self.write(
            merged_df.withColumn(_PARTITION_COLUMN, part)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN),
            part,
            dropping=affected_parts,
        )

    def _added(self, generation_prefix: str = "") -> list[str]:
        return [
            part for part in self.parts if part.startswith(f"added-{generation_prefix}")
        ]

    def _gather(self, parts: list[str], generation: int) -> StoredTable:
        return self.write(
            self.read(parts).hint("rebalance"),
            f"added-{generation}-{self.version + 1}",
            dropping=parts,
        )

    def _replace_view(self) -> None:
        if self._view is None:
            return
        schema = StructType.fromJson(self._state["schema"])
        fields = [schema[name] for name in self._view.columns or schema.names]
        columns = ", ".join(_quote_identifier(field.name) for field in fields)
        null_columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in fields
        )
        part_queries = [
            f"SELECT {columns} FROM {self._state['format']}.{_quote_identifier(directory)}"
            for directory in self.folders()
        ]
        view_name = ".".join(map(_quote_identifier, self._view.name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS "
            + (" UNION ALL ".join(part_queries) or f"SELECT {null_columns} LIMIT 0")
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        version, step = self.version, 1
        while step:
            if self._files.exists(self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _load(self, directories: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(directories, self._state["format"], schema)

    def _save(self, rows: DataFrame, part: Column | str) -> dict[str, str]:
        """Write `rows` to a new directory that is invisible to readers until committed, and return each part's path."""
        relative_dir = f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        output_dir = f"{self.location}/{relative_dir}"
        options = {"format": self._state["format"], "ignoreNullFields": "false"}
        if isinstance(part, str):
            rows.write.save(output_dir, **options)
            return {part: relative_dir}
        rows.withColumn(_PARTITION_COLUMN, part).write.save(
            output_dir, partitionBy=_PARTITION_COLUMN, **options
        )
        return {
            unquote(
                name.removeprefix(f"{_PARTITION_COLUMN}=")
            ): f"{relative_dir}/{name}"
            for name in self._files.names(output_dir)
        }


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def store(rows: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Create or replace the table at `location` with `rows`, and return a DataFrame that reads it back."""
    return StoredTable(rows.sparkSession, location, file_format).replace(rows).read()
