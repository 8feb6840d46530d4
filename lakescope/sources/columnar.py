"""Read Parquet and ORC files individually with Arrow inside Spark tasks.

Spark's readers apply one schema to all files and either fail on a corrupt file or silently skip it. An inventory
needs to read each file with its own schema and report each failure as a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.orc as orc
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakescope.sources.files import File, open_file, get_split_range

ROWS_PER_BATCH = 16_384

# Mapping from primitive Arrow type names to Spark types.
_FLAT_TYPES = {
    "null": NullType(),
    "bool": BooleanType(),
    "int8": ByteType(),
    **dict.fromkeys(("int16", "uint8"), ShortType()),
    **dict.fromkeys(("int32", "uint16", "time32"), IntegerType()),
    **dict.fromkeys(("int64", "uint32", "time64", "duration"), LongType()),
    "uint64": DecimalType(20, 0),
    **dict.fromkeys(("halffloat", "float"), FloatType()),
    "double": DoubleType(),
    **dict.fromkeys(("string", "large_string", "string_view"), StringType()),
    **dict.fromkeys(
        ("binary", "large_binary", "binary_view", "fixed_size_binary"), BinaryType()
    ),
    **dict.fromkeys(("date32", "date64"), DateType()),
    "timestamp": TimestampType(),
}


class ColumnarSplit:
    """A split of a Parquet or ORC file. The constructor reads the footer; `batches` reads the data."""

    def __init__(self, split: File):
        self._split = split
        if split["format"] == "parquet":
            self._reader = pq.ParquetFile(
                open_file(split), coerce_int96_timestamp_unit="us"
            )
            self.schema, self.declared_rows = (
                self._reader.schema_arrow,
                self._reader.metadata.num_rows,
            )
        else:
            self._reader = orc.ORCFile(open_file(split))
            self.schema, self.declared_rows = self._reader.schema, self._reader.nrows

    def declared_nulls(self) -> dict[str, int]:
        """Return footer null counts for the flat Parquet columns that have them in every row group of this split."""
        if self._split["format"] != "parquet" or len(set(self.schema.names)) < len(
            self.schema
        ):
            return {}
        footer, null_counts = self._reader.metadata, {}
        row_groups = [
            footer.row_group(group)
            for group in get_split_range(self._split, footer.num_row_groups)
        ]
        for index, leaf in enumerate(
            map(footer.schema.column, range(footer.num_columns))
        ):
            chunk_stats = [group.column(index).statistics for group in row_groups]
            is_flat = leaf.path == leaf.name and leaf.max_repetition_level == 0
            if is_flat and all(
                stats is not None and stats.has_null_count for stats in chunk_stats
            ):
                null_counts[leaf.name] = sum(stats.null_count for stats in chunk_stats)
        return null_counts

    def batches(self, columns: Sequence[str] | None = None) -> Iterator[pa.RecordBatch]:
        """Yield record batches from this split's row groups or stripes, in file order."""
        if self._split["format"] == "orc":
            for stripe in get_split_range(self._split, self._reader.nstripes):
                rows = self._reader.read_stripe(stripe, columns)
                yield from (
                    rows.slice(offset, ROWS_PER_BATCH)
                    for offset in range(0, len(rows), ROWS_PER_BATCH)
                )
        elif row_groups := get_split_range(self._split, self._reader.num_row_groups):
            remaining_rows = sum(
                self._reader.metadata.row_group(group).num_rows for group in row_groups
            )
            for batch in self._reader.iter_batches(
                ROWS_PER_BATCH, row_groups, columns, use_threads=False
            ):
                remaining_rows -= batch.num_rows
                yield batch
            if remaining_rows:
                raise ValueError(f"{remaining_rows} of the declared rows are missing")


def _is_list(dtype: pa.DataType) -> bool:
    return (
        pa.types.is_list(dtype)
        or pa.types.is_large_list(dtype)
        or pa.types.is_fixed_size_list(dtype)
    )


def to_spark_type(dtype: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type. Timestamps map to `TimestampType` with or without a time zone."""
    if isinstance(dtype, pa.BaseExtensionType):
        return to_spark_type(dtype.storage_type)
    if pa.types.is_dictionary(dtype):
        return to_spark_type(dtype.value_type)
    if pa.types.is_decimal(dtype):
        return DecimalType(dtype.precision, dtype.scale)
    if pa.types.is_map(dtype):
        return MapType(to_spark_type(dtype.key_type), to_spark_type(dtype.item_type))
    if _is_list(dtype):
        return ArrayType(to_spark_type(dtype.value_type))
    if pa.types.is_struct(dtype):
        return StructType(
            [StructField(field.name, to_spark_type(field.type)) for field in dtype]
        )
    return _FLAT_TYPES[str(dtype).partition("[")[0]]


def to_sql_type(dtype: pa.DataType) -> str:
    """Convert an Arrow type to a Spark SQL type string, such as `array<decimal(10,2)>`."""
    return to_spark_type(dtype).simpleString()


def encode_values(values: pa.Array) -> pa.Array:
    """Encode values as bytes for Spark to count. Within a SQL type, encodings match if and only if values do."""
    dtype = values.type
    if isinstance(dtype, pa.BaseExtensionType):
        return encode_values(values.storage)
    if pa.types.is_dictionary(dtype):
        return encode_values(values.dictionary_decode())
    if pa.types.is_map(dtype):
        return encode_values(
            values.cast(pa.list_(pa.struct([dtype.key_field, dtype.item_field])))
        )
    if _is_list(dtype):
        lists = values.cast(pa.list_(dtype.value_type))
        items = pa.ListArray.from_arrays(
            lists.offsets, _escape_and_delimit(lists.values)
        )
        return pc.if_else(values.is_valid(), pc.binary_join(items, b""), None)
    if pa.types.is_struct(dtype):
        return pc.if_else(values.is_valid(), encode_tuples(values.flatten()), None)
    if pa.types.is_floating(dtype):
        values = pc.add(values.cast(pa.float64()), 0.0)
    elif pa.types.is_timestamp(dtype):
        values = values.cast(pa.timestamp("us"), safe=False).cast(pa.int64())
    return (
        values
        if to_sql_type(dtype) in ("binary", "string")
        else values.cast(pa.string())
    ).cast(pa.binary())


def count_encoded_values(values: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the encoded non-null values and their counts. Numbers are counted before calling `encode_values`."""
    dtype = values.type
    if (
        pa.types.is_integer(dtype)
        or pa.types.is_temporal(dtype)
        or pa.types.is_decimal128(dtype)
        or dtype == pa.float64()
    ):
        distinct, counts = pc.value_counts(values.drop_null()).flatten()
        return encode_values(distinct), counts
    return tuple(pc.value_counts(encode_values(values).drop_null()).flatten())


def encode_tuples(columns: Sequence[pa.Array]) -> pa.Array:
    """Encode multiple columns as one composite value per row using `encode_values`. Nulls compare equal."""
    return pc.binary_join_element_wise(*map(_escape_and_delimit, columns), b"")


def _escape_and_delimit(values: pa.Array) -> pa.Array:
    escaped = pc.replace_substring(encode_values(values), ";", ";;")
    return pc.binary_join_element_wise(escaped, b";v", b"").fill_null(b";n")
