"""In-memory Python reference implementations that read whole files and tables to verify the Spark jobs."""

import csv
import hashlib
import io
import json
import re
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from functools import cache

import pyarrow.orc as orc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from tests.helpers import read_table_rows


@dataclass
class FileContent:
    names: list
    types: list
    row_count: int
    rows: list | None = field(default=None)

    def column(self, index):
        return [row[index] for row in self.rows]

    def nulls(self, index):
        return self.column(index).count(None)


def extension(path):
    name = path.rpartition("/")[2]
    return name[name.rindex(".") :].lower() if "." in name else ""


def fingerprint(names):
    normalized_names = sorted(map(str.lower, names))
    return hashlib.sha256("|".join(normalized_names).encode()).digest()[:6].hex()


def percent(numerator, denominator, decimals=2):
    return (
        float(round(Fraction(100 * numerator, denominator), decimals))
        if denominator
        else None
    )


def comparable(value):
    """Return a comparison key under which NaN equals NaN and 0.0 equals -0.0."""
    return repr(value + 0.0 if isinstance(value, float) else value)


def distinct(values):
    return len({comparable(value) for value in values if value is not None})


def _is_datetime(text, pattern):
    try:
        return bool(
            re.fullmatch(pattern, text, re.A) and datetime.fromisoformat(text[:19])
        )
    except ValueError:
        return False


def _is_integer(text, bits):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


_CELL_TYPE_CHECKS = {
    "int": lambda text: _is_integer(text, 32),
    "bigint": lambda text: _is_integer(text, 64),
    "double": lambda text: re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ),
    "date": lambda text: _is_datetime(text, r"\d{4}-\d\d-\d\d"),
    "timestamp": lambda text: _is_datetime(
        text, r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?"
    ),
    "boolean": lambda text: text.lower() in ("true", "false"),
}


def _infer_cell_type(cells):
    return next(
        (
            dtype
            for dtype, check in _CELL_TYPE_CHECKS.items()
            if cells and all(map(check, cells))
        ),
        "string",
    )


def _parse_delimited(data, delimiter):
    lines = [
        line for line in re.split("\r?\n", data.decode("utf-8-sig", "replace")) if line
    ]
    names, *rows = [
        next(csv.reader([line], delimiter=delimiter)) for line in lines
    ] or [[]]
    rows = [
        [cell or None for cell in (row + [""] * len(names))[: len(names)]]
        for row in rows
    ]
    non_null_cells = [[row[i] for row in rows if row[i]] for i in range(len(names))]
    return FileContent(
        names, list(map(_infer_cell_type, non_null_cells)), len(rows), rows
    )


def _infer_json_type(values):
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    if value_types and value_types <= {int, float}:
        return "double"
    if value_types == {list}:
        return (
            f"array<{_infer_json_type([item for value in values for item in value])}>"
        )
    if value_types == {dict}:
        keys = sorted(set().union(*values))
        return (
            "struct<"
            + ",".join(
                f"{key}:{_infer_json_type([value.get(key) for value in values])}"
                for key in keys
            )
            + ">"
        )
    return "boolean" if value_types == {bool} else "string"


def _parse_json(data):
    text = data.decode("utf-8-sig", "surrogateescape").lstrip()
    value, end = json.JSONDecoder().raw_decode(text)
    if re.search("[\udc80-\udcff]", text[:end]):
        return None
    records = value if isinstance(value, list) else [value]
    names = sorted({key for record in records for key in record.keys()})
    types = [
        _infer_json_type([record.get(name) for record in records]) for name in names
    ]
    return FileContent(
        names,
        types,
        len(records),
        [[record.get(name) for name in names] for record in records],
    )


def _read_columnar(reader, schema, row_count):
    content = FileContent(
        schema.names,
        [from_arrow_type(dtype).simpleString() for dtype in schema.types],
        row_count,
    )
    try:
        content.rows = [list(row.values()) for row in reader.read().to_pylist()]
    except OSError:
        pass
    return content


def read_content(suffix, data):
    """Parse a file's bytes. Return None if the schema is unreadable; `rows` is None if only the data is corrupt."""
    try:
        if suffix in (".csv", ".tsv"):
            return _parse_delimited(data, "," if suffix == ".csv" else "\t")
        if suffix == ".parquet":
            reader = pq.ParquetFile(io.BytesIO(data))
            return _read_columnar(reader, reader.schema_arrow, reader.metadata.num_rows)
        if suffix == ".orc":
            reader = orc.ORCFile(io.BytesIO(data))
            return _read_columnar(reader, reader.schema, reader.nrows)
        return _parse_json(data) if suffix == ".json" else None
    except (ValueError, OSError, AttributeError):
        return None


@cache
def lake_bytes(data_dir, lake="lake_files"):
    return dict(
        sorted(
            (row["file_path"], row["file_bytes"])
            for row in read_table_rows(data_dir, lake)
        )
    )


@cache
def lake_contents(data_dir, lake="lake_files"):
    csv.field_size_limit(1 << 30)
    return {
        path: read_content(extension(path), data)
        for path, data in lake_bytes(data_dir, lake).items()
    }


def get_readable_files(data_dir, *suffixes, under=""):
    return {
        path: content
        for path, content in lake_contents(data_dir).items()
        if content and content.rows is not None and path.startswith(under)
        if not suffixes or extension(path) in suffixes
    }


class FeedTable:
    """An in-memory table built by merging the schemas and rows of the files in a table directory."""

    def __init__(self, files):
        self.files = files
        self.fields = {}
        self.conflicts = []
        for path, content in files.items():
            for name, dtype in zip(content.names, content.types) if content else ():
                _, expected_type = self.fields.setdefault(name.lower(), (name, dtype))
                if dtype != expected_type:
                    self.conflicts.append((path, name.lower(), expected_type, dtype))
        self.merges = bool(files) and all(files.values()) and not self.conflicts
        self.is_sound = self.merges and all(
            content.rows is not None for content in files.values()
        )
        valid_files = files.values() if self.is_sound else ()
        self.rows = [
            dict(zip(map(str.lower, file.names), row))
            for file in valid_files
            for row in file.rows
        ]

    def column(self, key):
        return [row.get(key) for row in self.rows]


def load_feed_tables(data_dir, lake="lake_files"):
    files_by_table = {}
    for path, content in lake_contents(data_dir, lake).items():
        if match := re.fullmatch("Files/feeds/parquet/([^/]+)/(.+)", path):
            files = files_by_table.setdefault(match[1], {})
            if "/" not in match[2] and path.endswith(".parquet"):
                files[path] = content
    return {name: FeedTable(files) for name, files in files_by_table.items()}
