"""Canonical value representations for comparing and counting across columns of any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_entries,
    replace,
    sort_array,
    to_json,
    transform,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)


def value_text(value: Column, kind: DataType) -> Column:
    """Return a canonical string that two values of type `kind` share if and only if they are equal; null only for null.

    NaN equals NaN, 0.0 equals -0.0, and nested values are compared by content with null-safe equality.
    """
    if isinstance(kind, (FloatType, DoubleType)):
        return (value + 0.0).cast("string")
    if isinstance(kind, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, VariantType):
        return to_json(value)
    if isinstance(kind, ArrayType):
        return array_join(
            transform(value, lambda item: _encode_value(item, kind.elementType)), ""
        )
    if isinstance(kind, MapType):
        encoded_entries = transform(
            map_entries(value),
            lambda entry: concat(
                _encode_value(entry.key, kind.keyType),
                _encode_value(entry.value, kind.valueType),
            ),
        )
        return array_join(sort_array(encoded_entries), "")
    if isinstance(kind, StructType):
        positional_schema = StructType(
            [StructField(f"f{i}", field.dataType) for i, field in enumerate(kind)]
        )
        renamed = value.cast(positional_schema)
        encoded_fields = [
            _encode_value(renamed[field.name], field.dataType)
            for field in positional_schema
        ]
        return when(value.isNotNull(), concat_ws("", *encoded_fields))
    return value.cast("string")


def _encode_value(value: Column, kind: DataType) -> Column:
    """Escape and terminate the value's canonical string so that concatenated values are unambiguous."""
    escaped = replace(value_text(value, kind), lit(";"), lit(";;"))
    return coalesce(concat(escaped, lit(";v")), lit(";n"))


def value_hash(value: Column, kind: DataType) -> Column:
    """Return a 64-bit hash that is the same for equal values, or null for null input."""
    is_scalar = not isinstance(kind, (ArrayType, MapType, StructType, VariantType))
    return when(
        value.isNotNull(), xxhash64(value if is_scalar else value_text(value, kind))
    )


def comparable(value: Column, kind: DataType) -> tuple[str, Column]:
    """Normalize to one of five type categories and return (category, value). Equality and inequality are preserved."""
    if isinstance(kind, (IntegralType, BooleanType)):
        return "whole", value.cast("bigint")
    if isinstance(kind, DateType):
        return "whole", unix_date(value).cast("bigint")
    if isinstance(kind, TimestampType):
        return "whole", unix_micros(value)
    if isinstance(kind, TimestampNTZType):
        return "time", value
    if isinstance(kind, (FloatType, DoubleType)):
        return "real", value.cast("double")
    return "text" if isinstance(kind, StringType) else "rendered", value_text(
        value, kind
    )
