"""Read CSV and TSV files. Tasks only split text at line boundaries; Spark handles parsing, type inference and counts.

Each non-empty line is a row. Cells may be enclosed in double quotes, and whitespace is not trimmed.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from lakescope.functions.times import CLOCK_PATTERN, DATE_PATTERN
from lakescope.sources.files import File, map_splits, open_file, get_split_range

DELIMITERS = {"csv": ",", "tsv": "\t"}
BLOCK_BYTES = 4 << 20

# Candidate column types, in order of preference. A column that matches none falls back to string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}(?:[T ]{CLOCK_PATTERN}:[0-5]\d(?:\.\d+)?)?\z"
)
_QUOTED_CELL_PATTERN = r'"((?:[^"]++|"")*+)"?'

_BLOCK_SCHEMA = (
    "file_path string, file_size_bytes bigint, modified_at timestamp_ntz, format string, "
    "block_at bigint, header string, text string, scan_error string"
)


def read_text_blocks(splits: DataFrame) -> DataFrame:
    """Read each split with `line_blocks`, reporting a `scan_error` for unreadable splits."""
    return map_splits(splits, line_blocks, _BLOCK_SCHEMA)


def line_blocks(
    split: File, first_lines: int | None = None, naming: Sequence[str] = ()
) -> Iterator[dict]:
    """Yield a split's `text` in blocks of complete lines, or only the file's first `first_lines` data rows.

    Every block includes the `header`, the first non-empty line. Each file also yields a row without `text`, so
    that empty files appear in the output. The rest of a file is skipped unless its lowercased header contains
    every substring in `naming`.
    """
    source = open_file(split)
    byte_range = get_split_range(split, source.size())
    stream = io.BufferedReader(source)
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    non_empty_lines = (line for line in stream if _strip_line_ending(line))
    header = (
        _strip_line_ending(next(non_empty_lines, b"")).decode(errors="replace") or None
    )
    if split["split_no"] == 0:
        yield {"block_at": -1, "header": header}
    if not all(
        substring in (header or "").lower().replace('""', '"') for substring in naming
    ):
        return
    if first_lines is None:
        blocks = _read_lines_in_range(stream, byte_range)
    else:
        blocks = (
            []
            if split["split_no"]
            else [(0, b"".join(islice(non_empty_lines, first_lines)))]
        )
    for offset, block in blocks:
        yield {
            "block_at": offset,
            "header": header,
            "text": block.decode(errors="replace"),
        }


def _strip_line_ending(line: bytes) -> bytes:
    return line.removesuffix(b"\n").removesuffix(b"\r")


def _read_lines_in_range(
    stream: io.BufferedReader, byte_range: range
) -> Iterator[tuple[int, bytes]]:
    """Yield `(offset, block)` pairs for lines that start within `byte_range`, from the current stream position."""
    if byte_range.start > stream.tell():
        stream.seek(byte_range.start - 1)
        stream.readline()
    while (offset := stream.tell()) < byte_range.stop and (
        block := stream.read(min(BLOCK_BYTES, byte_range.stop - offset))
    ):
        yield offset, block if block.endswith(b"\n") else block + stream.readline()


def lines(text: Column | str) -> Column:
    """Split text into an array of non-empty lines."""
    normalized_text = replace(concat(text, lit("\n")), lit("\r\n"), lit("\n"))
    return array_remove(F.split(normalized_text, "\n"), "")


def split_raw_cells(line: Column) -> Column:
    """Split a line into cells on the delimiter for the row's `format`, preserving quotes."""
    branches = []
    for format_name, delimiter in DELIMITERS.items():
        cell_pattern = lit(f"{delimiter}((?:{_QUOTED_CELL_PATTERN})?[^{delimiter}]*+)")
        quote_aware_cells = regexp_extract_all(
            concat(lit(delimiter), line), cell_pattern, 1
        )
        cells = when(line.contains('"'), quote_aware_cells).otherwise(
            F.split(line, delimiter)
        )
        branches.append(when(col("format") == format_name, cells))
    return coalesce(*branches)


def unquoted(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape any doubled quotes inside them."""
    inner = replace(
        regexp_extract(cell, rf"\A{_QUOTED_CELL_PATTERN}", 1), lit('""'), lit('"')
    )
    after_quotes = regexp_replace(cell, rf"\A{_QUOTED_CELL_PATTERN}", "")
    return when(cell.startswith('"'), concat(inner, after_quotes)).otherwise(cell)


def parse_header_names(header: Column) -> Column:
    """Parse the header into column names, returning an empty array for an empty file."""
    return coalesce(transform(split_raw_cells(header), unquoted), array())


def parse_row_values(line: Column) -> Column:
    """Parse a line into an array of values, converting empty cells to null."""
    return transform(
        split_raw_cells(line),
        lambda cell: when(~cell.isin("", '"', '""'), unquoted(cell)),
    )


def _type_bitmask(*types: str) -> Column:
    return lit(sum(1 << INFERRED_TYPES.index(name) for name in types))


@cache
def fitting_types(column: str) -> Column:
    """Return a bitmask of compatible types for each cell in `column`. Their bitwise AND gives the column's types."""
    cell = col(column)
    # Failed casts are very slow, so avoid casting to int and only cast after a pattern has matched.
    bigint_value = cell.try_cast("bigint")
    integer_mask = (
        when(
            (octet_length(cell) < 10) | bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    temporal_mask = (
        when(F.substring(cell, 1, 10).try_cast("date").isNull(), _type_bitmask())
        .when(length(cell) == 10, _type_bitmask("date", "timestamp"))
        .otherwise(_type_bitmask("timestamp"))
    )
    is_boolean = (octet_length(cell) <= len("false")) & cell.rlike(
        r"\A(?i:true|false)\z"
    )
    boolean_mask = when(is_boolean, _type_bitmask("boolean")).otherwise(_type_bitmask())
    # Run cheap checks first so that most cells need only one regex match. No number or date sorts after "A".
    return (
        when(cell >= "A", boolean_mask)
        .when(
            cell.contains("-") & cell.rlike(_DATE_OR_TIMESTAMP_PATTERN), temporal_mask
        )
        .when(~cell.contains(".") & cell.rlike(INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(_DECIMAL_PATTERN), _type_bitmask("double"))
        .otherwise(_type_bitmask())
    )


def preferred_type(
    type_mask: Column, candidates: Sequence[str] = INFERRED_TYPES
) -> Column:
    """Return the first candidate type set in a `fitting_types` bitmask, falling back to `string`."""
    return coalesce(
        *[
            when(type_mask.bitwiseAND(_type_bitmask(dtype)) != 0, dtype)
            for dtype in candidates
        ],
        lit("string"),
    )


def infer_column_types(
    header: Column, column_stats: Column, row_count: Column
) -> Column:
    """Infer a file's column types and null counts from the type bitmask and non-null count at each position.

    Types are inferred from all cells, so a mismatched value late in the file is not missed.
    """

    def describe_column(name: Column, position: Column) -> Column:
        stats = get(column_stats, position)
        sql_type = preferred_type(stats.fits)
        json_type = (
            when(sql_type == "int", "integer")
            .when(sql_type == "bigint", "long")
            .otherwise(sql_type)
        )
        return struct(
            name.alias("column_name"),
            sql_type.alias("column_type"),
            concat(lit('"'), json_type, lit('"')).alias("type_json"),
            (row_count - coalesce(stats.filled, lit(0))).alias("null_count"),
        )

    return transform(parse_header_names(header), describe_column)
