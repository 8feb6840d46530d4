"""Read the files that are packed into `lake_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakescope.functions.times import moment, utc_now
from lakescope.operators.metadata import describe_files
from lakescope.operators.profile import with_null_pct
from lakescope.session import new_folder, new_scratch_folder, temporary_pins
from lakescope.sources.files import file_format, filter_by_format
from lakescope.sources.packed import select_packed_files, unpack_files
from lakescope.sources.tables import read_table

FILES_ROOT = "Files"


def _files(spark: SparkSession, data_dir: str, path_prefix: str = "") -> DataFrame:
    return select_packed_files(read_table(spark, data_dir, "lake_files"), path_prefix)
