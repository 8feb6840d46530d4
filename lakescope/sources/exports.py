"""Export data for external consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, ltrim, struct, to_json

from lakescope.session import new_folder
from lakescope.sources.hadoop import HadoopFiles


def write_json_array(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write `df` as a single pretty-printed JSON array for manual editing, preserving nulls.

    Executors sort and serialize the rows; their part files are then concatenated as a byte stream.
    An interrupted write leaves any existing file intact.
    """
    spark = df.sparkSession
    staging_dir = new_folder(spark, "json-array")
    row_json = to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    df.orderBy(*order_by).select(concat(lit(","), ltrim(row_json))).write.text(
        staging_dir
    )

    source = HadoopFiles(spark, staging_dir)
    with HadoopFiles(spark, path).publish(path, replace=True) as out:
        out.write(b"[\n")
        skip_leading_comma = True
        for name in source.names(staging_dir):
            with source.open(f"{staging_dir}/{name}") as part_file:
                if skip_leading_comma:
                    skip_leading_comma = part_file.read() != ord(",")
                part_file.transferTo(out)
        out.write(b"]\n")


def publish_table(df: DataFrame, name: str, file_format: str = "parquet") -> None:
    """Create or overwrite the catalog table `name`, in any format the cluster supports, including Delta."""
    df.write.saveAsTable(name, format=file_format, mode="overwrite")


def append_to_database(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Append `df` to a warehouse table over JDBC, using one transaction per partition."""
    df.write.jdbc(url, table, mode="append", properties=properties)
