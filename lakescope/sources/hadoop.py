"""Minimal file operations for stored tables, using the same Hadoop file systems that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFiles:
    """A wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.path(location).getFileSystem(self._settings)

    def exists(self, file_path: str) -> bool:
        return self.system.exists(self.path(file_path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self.system.listStatus(self.path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self.system.mkdirs(self.path(directory))

    def open(self, file_path: str) -> closing[JavaObject]:
        return closing(self.system.open(self.path(file_path)))

    def read_text(self, file_path: str) -> str:
        with self.open(file_path) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self.system.getContentSummary(self.path(directory)).getLength()

    @contextmanager
    def publish(self, file_path: str, *, replace: bool) -> Iterator[JavaObject]:
        """Yield an output stream to a temporary file that is atomically renamed to `file_path` on success.

        Unless `replace` is set, raise `FileExistsError` if the target exists at the time of the rename.
        """
        target_path = self.path(file_path)
        temp_path = self.path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self.system.create(temp_path)) as stream:
            yield stream
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        try:
            file_context_cls.getFileContext(
                self.system.getUri(), self._settings
            ).rename(temp_path, target_path, options)
        except Py4JJavaError as error:
            if not replace and self.exists(file_path):
                raise FileExistsError(f"{file_path} already exists") from error
            raise
