"""Packed lakes: data lakes stored as a table with one row per file, including its binary content."""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from lakescope.session import spread
from lakescope.sources.files import (
    File,
    map_files,
    qualify_location,
    resolve_filesystem,
)
from lakescope.sources.hadoop import HadoopFiles


def select_packed_files(lake_df: DataFrame, directory: str = "") -> DataFrame:
    """Build a file set from `file_path`, `modified_at` and `file_bytes`, optionally restricted to one directory."""
    filtered_df = (
        lake_df.filter(col("file_path").startswith(directory.rstrip("/") + "/"))
        if directory
        else lake_df
    )
    size_bytes = octet_length("file_bytes").cast("bigint")
    return filtered_df.select(
        "file_path", size_bytes.alias("file_size_bytes"), "modified_at", "file_bytes"
    )


def unpack_files(lake_df: DataFrame, root: str, directory: str = "") -> str:
    """Extract the packed files in `directory` (all by default) under `root` and return that directory's new location.

    Task retries are idempotent. Modification times are preserved on mounted file systems; remote stores set their own.
    """
    spark = lake_df.sparkSession
    root = qualify_location(spark, root)
    HadoopFiles(spark, root).make_folder(
        output_dir := f"{root}/{directory}".rstrip("/")
    )

    def write_file(file: File) -> Iterator[dict]:
        if ".." in file["file_path"].split("/"):
            raise ValueError(f"{file['file_path']!r} would land outside {root}")
        fs, path = resolve_filesystem(f"{root}/{file['file_path']}")
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path, compression=None) as out:
            out.write(file["file_bytes"])
        if isinstance(fs, pafs.LocalFileSystem):
            mtime_ns = (
                (file["modified_at"] - datetime(1970, 1, 1))
                // timedelta(microseconds=1)
                * 1000
            )
            os.utime(path, ns=(mtime_ns, mtime_ns))
        yield {}

    written_df = map_files(
        spread(select_packed_files(lake_df, directory), "file_path"),
        write_file,
        "file_path string",
    )
    written_df.write.save(format="noop", mode="append")
    return output_dir
