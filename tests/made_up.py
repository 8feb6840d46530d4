"""A small synthetic dataset covering the edge cases that the table constraints allow.

All data, including the corrupt files and malformed payloads, is generated for the tests. Each table is skewed
so that a third of its rows share one key, timestamps often tie, and nulls and duplicates appear wherever allowed.
"""

import io
import json
import random
import struct
import zlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq

from tests.helpers import make_arrow_table

OPEN_END = datetime(9999, 12, 31)
NAN = float("nan")
EDGE_CASE_COLUMN_NAMES = [
    "id",
    "ID",
    "sku",
    "a|b",
    "a",
    "b",
    "größe",
    "数量",
    " id",
    "x.y",
    "t`k",
    "\U0001f600",
    "\uff21",
    "",
]
LEDGER_SCHEMA = (
    "ledger_id bigint, txn_ref string, ledger_date date, event_ts timestamp_ntz, sku string, ean string, "
    "asin string, quantity int, weight_kg double, unit_cost decimal(10,2), remark string, legacy_code string, "
    "tags array<string>, parcel struct<a:int,b:int>, batch_file string, line_no int, loaded_at timestamp_ntz"
)


def parquet_bytes(columns, **options):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def orc_bytes(columns, **options):
    buffer = io.BytesIO()
    orc.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue()


def corrupt_parquet_pages(content):
    return content[:4] + b"\xff" * 30 + content[34:]


def encode_avro_long(value):
    value = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def avro_sized(data):
    return encode_avro_long(len(data)) + data


def build_avro_file(fields, blocks, codec="null", compress=bytes):
    """Build an Avro container file from a mapping of field names to types and blocks of pre-encoded records."""
    schema = {
        "type": "record",
        "name": "row",
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }
    header = [
        b"avro.schema",
        json.dumps(schema).encode(),
        b"avro.codec",
        codec.encode(),
    ]
    sync_marker = bytes(range(100, 116))
    body = [
        encode_avro_long(len(block))
        + avro_sized(compress(b"".join(block)))
        + sync_marker
        for block in blocks
    ]
    return b"".join(
        [
            b"Obj\x01",
            encode_avro_long(2),
            *map(avro_sized, header),
            b"\0",
            sync_marker,
            *body,
        ]
    )


def _build_landing_files():
    products = {
        "SKU": ["007", None],
        "ean": [12, 13],
        "asin": [" a", ""],
        "ean_qty_per_sku": [2**31, -4],
    }
    nested_columns = {
        "x.y": [NAN, None, -0.0],
        "tags": [[], None, [None, "a"]],
        "box": [{"w": None}, None, {"w": 1}],
        "price": pa.array([Decimal("1.50"), None, None], pa.decimal128(10, 2)),
        "day": [date(2025, 1, 1)] * 3,
        "at": [datetime(2025, 1, 1, tzinfo=timezone.utc)] * 3,
    }
    return {
        "types.csv": (
            b"int,big,huge,real,day,at,no_day,flag,spaced,mixed,none,late\n"
            b"+1,2147483648,9223372036854775808,1e5,2024-02-29,2025-01-01,2025-02-30,TRUE, 1,1,,1\n"
            b"-2147483648,007,1,.5,2025-01-01,2025-03-09 02:30:00.123456789,2025-01-01,fAlse,2,true,,NaN\n"
        ),
        "quotes.CSV": b'\xef\xbb\xbf"a,""b""",c,c,\r\n\r\n"1","x,y",a"b,""\r\n2\r\n3,"4"5,6,7,8,9\r\n,\r\n"",",",""""',
        "tabs.tsv": b'\n\na\tb,c\n\t\n1\t"x\ty"\ncaf\xe9 \xf0\x9f\t\n',
        "rare null.csv": b"a,b\n" + b"1,1\n" * 19_998 + b",\n1,\n",
        "empty.csv": b"",
        "blank.csv": b"\n\r\n",
        "_header.csv": b"a,b",
        "k=1/a%20b #?[1].csv": b"a\n1\n",
        "products.csv": b"ean_qty_per_sku,ASIN,ean,sku\n+5,a,001,s \n1.0,b\n\n,c\n 2,d\n99999999999\n-0,e,f,g,h\n",
        "products_twice.csv": b"ean_qty_per_sku,asin,ean,sku,SKU\n1,a,b,c,d\n",
        "products.json": (
            b'[{"sku":"a","ean":7},{"asin":"","ean_qty_per_sku":"03"},{"ean_qty_per_sku":3.0},'
            b'{"ean_qty_per_sku":true},{"ean_qty_per_sku":-1},{}]'
        ),
        "products_cut.json": b'[{"sku":"a","ean":"b","asin":"c","ean_qty_per_sku":1},',
        "products.parquet": parquet_bytes(products),
        "products.orc": orc_bytes({**products, "ean_qty_per_sku": [3.0, None]}),
        "products_decimal.parquet": parquet_bytes(
            {**products, "ean_qty_per_sku": [Decimal(3), None]}
        ),
        "products_ruined.parquet": corrupt_parquet_pages(parquet_bytes(products)),
        "nested.json": (
            b' [{"a":1,"A":[1,2.5],"s":{"b":[],"B":null},"m":1,"big":9223372036854775808,"e":{}},\n'
            b'{"a":1e2,"A":[null],"s":{"a":{"z":true}},"m":"1","n":null,"l":[[1],[{"k":1}]]}] junk'
        ),
        "lines.json": b'{"a":1}\n{"b":2}\n',
        "tail.json": b'\xef\xbb\xbf{"a":"]}\\\\"}\ncaf\xe9',
        "latin.json": b'{"a":"caf\xe9"}',
        "cases.json": b'[{"s":{"id":1},"d":"x","d":1,"f":1.0,"\\u00c4":{"a:b,c>":0}},{"s":{"ID":1},"f":1,"q":"\\","}]',
        "nan.json": b'[{"NaN":"Infinity","n":NaN},{"n":-1,"i":[-Infinity]}]',
        "hole.json": b'[{"a":1},]',
        "no_comma.json": b'[{"a":1} {"a":2}]',
        "break.json": b'{"a":"line\nbreak"}',
        "none.json": b"[]",
        "bare.json": b"{}",
        "numbers.json": b'[{"a":1},2]',
        "text.json": b'"a"',
        "empty.json": b"",
        "nested.PARQUET": parquet_bytes(nested_columns),
        "nested.orc": orc_bytes(nested_columns),
        "no_rows.parquet": parquet_bytes({"a": pa.array([], pa.int32())}),
        "misnamed.orc": parquet_bytes({"a": [1]}),
        ".hidden": b"x",
        "notes.": b"x",
        "single.delta": b"x",
        "junk.avro": b"junk",
    }


def _feed():
    nested = {
        "id": [1, 2, 3],
        "w": [NAN, NAN, 0.0],
        "t": [["a;", "b"], ["a", ";b"], []],
        "s": [{"a": None}] * 3,
    }
    return {
        "depot_balances/a.parquet": parquet_bytes(nested),
        "depot_balances/b.parquet": parquet_bytes(
            {"x.y": ["p", "P"], "W": [-0.0, None], "ID": [4, 5]}
        ),
        "depot_balances/c.PARQUET": b"junk",
        "depot_balances/deeper/d.parquet": b"junk",
        "resent/a.parquet": parquet_bytes({"id": range(5000), "k": [0] * 5000}),
        "resent/b.parquet": parquet_bytes({"id": [7], "k": [1]}),
        "retyped/0.parquet": b"junk",
        "retyped/a.parquet": parquet_bytes({"id": pa.array([1], pa.int32())}),
        "retyped/b.parquet": parquet_bytes({"Id": [1]}),
        "widened/a.parquet": parquet_bytes({"id": [1], "v": [[1]]}),
        "widened/b.parquet": parquet_bytes({"id": [2], "v": [["1"]]}),
        "ruined/a.parquet": corrupt_parquet_pages(
            parquet_bytes({"other": range(9), "id": range(9)})
        ),
        "no rows/a.parquet": parquet_bytes({"id": pa.array([], pa.int64())}),
        "no_files/_SUCCESS": b"",
        "loose.parquet": parquet_bytes({"id": [1]}),
    }


def _build_delta_table_files():
    def commit(table, version, *actions):
        lines = [
            action if isinstance(action, str) else json.dumps(action)
            for action in actions
        ]
        return {
            f"{table}.delta/_delta_log/{version:020d}.json": "\n".join(lines).encode()
        }

    def metadata(*names, partition_by=()):
        fields = [{"name": name, "type": "long"} for name in names]
        return {
            "metaData": {
                "schemaString": json.dumps({"fields": fields}),
                "partitionColumns": partition_by,
            }
        }

    def add(path, **partition_values):
        return {"add": {"path": path, "partitionValues": partition_values}}

    data = parquet_bytes({"a": [1, None, None]})
    remove = {"remove": {"path": "1.parquet"}}
    return {
        **commit(
            "grown",
            0,
            metadata("a", "p", partition_by=["p"]),
            add("1.parquet", p="x"),
            add("a%20b+c", p=None),
        ),
        **commit(
            "grown",
            1,
            remove,
            add("1.parquet", p="y"),
            metadata("b", "a", "p", partition_by=["p"]),
        ),
        **commit("grown", 2),
        "grown.delta/1.parquet": data,
        "grown.delta/a b+c": data,
        "grown.delta/uncommitted.parquet": data,
        **commit("emptied", 0, metadata("a"), add("1.parquet"), remove),
        **commit("lost", 0, metadata("a"), add("1.parquet")),
        **commit("ruined", 0, metadata("a"), add("1.parquet")),
        "ruined.delta/1.parquet": corrupt_parquet_pages(data),
        **commit("gap", 1, metadata("a")),
        **commit("cut", 0, metadata("a"), '{"add": {"path": "1'),
        **commit("trailing", 0, metadata("a"), "{} x"),
        **commit("no_schema", 0, add("1.parquet")),
    }


def lake():
    fields = {"n": ["null", "long"], "w": "double"}
    records = [b"\0" + struct.pack("<d", NAN), b"\2\6" + struct.pack("<d", 1)]
    deflated = build_avro_file(
        fields,
        [records, records[:1]],
        "deflate",
        lambda data: zlib.compress(data)[2:-4],
    )
    capture_files = {
        "a.AVRO": deflated,
        "none.avro": build_avro_file(fields, []),
        "cut.avro": deflated[:-3],
    }
    files_by_dir = {
        "Files/landing": _build_landing_files(),
        "Files/feeds/parquet": _feed(),
        "Tables": _build_delta_table_files(),
        "Capture": capture_files,
    }
    return {
        f"{base_dir}/{path}": content
        for base_dir, files in files_by_dir.items()
        for path, content in files.items()
    }


def build_updated_lake_files():
    def make_parquet(num_rows):
        return parquet_bytes(
            {
                "id": pa.array(range(num_rows), pa.int64()),
                "Day": pa.nulls(num_rows, pa.int8()),
            }
        )

    days = [date(2025, 1, 2), None, date(1, 1, 1), None]
    stats_columns = {
        "s": [{"a": 1, "b": 2}] * 4,
        "day": days,
        "text": ["é", "z", None, None],
        "m": [Decimal("-1.50")] * 4,
    }
    feed_updates = {
        "parts/day=2025-01-01/n=01/a.parquet": make_parquet(1),
        "parts/DAY=2025-01-02/n=1/a.parquet": parquet_bytes({"day": ["stored"]}),
        "parts/day=2025-01-03/n=__HIVE_DEFAULT_PARTITION__/a.parquet": make_parquet(1),
        "parts/day=2025-01-03/n=2/_hidden.parquet": b"junk",
        "parts/_temporary/day=2025-01-04/n=1/a.parquet": b"junk",
        "escaped/k=a%20b/x=1.0/a.parquet": make_parquet(1),
        "escaped/k=a b/x=1/a.parquet": make_parquet(2),
        "escaped/k=a+b%/x=3000000000/a.parquet": make_parquet(1),
        "mixed/a.parquet": make_parquet(1),
        "mixed/k=1/a.parquet": make_parquet(1),
        "rowless/k=1/a.parquet": make_parquet(0),
        "resent/c.parquet": parquet_bytes(stats_columns, row_group_size=2),
        "resent/d.parquet": parquet_bytes(stats_columns, write_statistics=["day"]),
        "depot_balances/a.parquet": b"cut",
    }
    files = {path: data for path, data in lake().items() if "tabs" not in path}
    files["Files/landing/bare.json"] = b"[]"
    return files | {
        f"Files/feeds/parquet/{path}": data for path, data in feed_updates.items()
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def hot(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def time(self, start, num_steps, **interval):
        return start + timedelta(**interval) * self.randrange(num_steps)

    def with_copies(self, rows):
        return (
            self.sample(rows, len(rows))
            + self.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 4)
        )

    def product(self):
        other_keys = [
            (f"s{i}", self.choice([f"e{i // 2}", "000", ""]), f"e{(i + 1) // 2}")
            for i in range(40)
        ]
        other_keys += [
            (None, "e1", "x"),
            ("s1", None, None),
            (None, None, None),
            ("S1 ", "0", ""),
        ] * 2
        return self.hot(("kit", "1", "k"), other_keys)

    def quantity(self):
        return self.maybe(self.choice([1, 1, 1, 1, 1, 2, 2**31 - 1]))


def _generate_archive_rows(rng):
    rows = [
        (1, None, "Archive", "Archive", 0, True, False),
        (2, 1, "tables", "Archive/tables", 0, True, False),
    ]
    rows += [
        (3, 4, "loop", "loop", 0, True, False),
        (4, 3, "loop", "pool", 0, True, False),
    ]
    rows += [
        (5, 5, "self", "self", 0, True, False),
        (6, -1, "orphan", "k=1", 0, True, False),
    ]
    rows += [
        (i, i - 1 if i > 7 else 1, "deep", f"deep{i}", 0, True, i == 9)
        for i in range(7, 150)
    ]
    for i in range(150, 210):
        parent = rng.hot(rows[1], rows[:6] + rows[148:])
        name = rng.choice(["t/", "y=1", "y=2", "m=", "=x", "a=b=c", "in.parquet"])
        rows.append(
            (i, parent[0], name, parent[3] + rng.choice("/\\") + name, 7, True, False)
        )
    folders = list(rows)
    for i in range(210, 900):
        parent = rng.hot(folders[150], folders + rows[-2:])
        name = f"f{i}" + rng.choice(
            [".parquet", ".parquet", ".CSV", ".", "", ".csv.gz", ".json "]
        )
        size = rng.choice(
            [0, -2048, 1023, 1152, 1048575, 262144, 5 * 1024**5, rng.randrange(10**10)]
        )
        rows.append(
            (
                i,
                rng.maybe(parent[0], 0.98),
                name,
                f"{parent[3]}/{name}",
                size,
                False,
                i % 50 > 0,
            )
        )
    errors = [
        rng.maybe(rng.choice(["", "denied"]), 0.1) if row[0] > 151 else None
        for row in rows
    ]
    return [
        (*row, rng.maybe(datetime(2025, 1, 1 + row[0] % 2)), error)
        for row, error in zip(rows, errors)
    ]


def _generate_scan_records(rng, archive_rows):
    def generate_stats():
        names = rng.choice(
            [
                EDGE_CASE_COLUMN_NAMES[:3],
                EDGE_CASE_COLUMN_NAMES[2:],
                rng.sample(
                    [*EDGE_CASE_COLUMN_NAMES, None], rng.choice([0, 1, 2, 9, 12])
                ),
            ]
        )
        null_counts = [0, 0, 0, 1, 1, 3, -1]
        return [
            (
                n,
                rng.maybe(rng.hot("bigint", ["int"])),
                rng.maybe(rng.choice(null_counts), 0.98),
            )
            for n in names
        ]

    suffixes = [".csv", ".csv", ".Parquet", ".txt", ""]
    files = [
        (
            f"{rng.hot('inbox/', ['a/', 'a/b/', 'a.b' + chr(92), ''])}{i}{rng.choice(suffixes)}",
            1152,
        )
        for i in range(250)
    ]
    rows = []
    for path, size in files + [(entry[3], entry[4]) for entry in archive_rows[-100:]]:
        stats = generate_stats()
        modified = rng.choice(
            [datetime(2025, 1, 1), datetime(2025, 1, 2), datetime(2025, 6, 1)]
        )
        for week in rng.sample(range(5), rng.randrange(1, 6)):
            stats = generate_stats() if rng.random() < 0.2 else stats
            row_count = rng.maybe(rng.choice([0, 8, 32, 800, 20_000, 19_999]))
            metadata = (
                size + rng.hot(1, [0]),
                rng.maybe(modified),
                row_count,
                rng.maybe(stats),
                rng.maybe("", 0.2),
            )
            rows.append((path, datetime(2025, 3, 2 + 7 * week, 2, 30), *metadata))
    return rng.with_copies(rows)


def _generate_ledger_rows(rng):
    rows = []
    for i in range(1500):
        loaded_at = datetime(2025, 1, 20) + timedelta(hours=30) * rng.hot(20, [i // 30])
        event_ts = rng.maybe(rng.time(loaded_at - timedelta(days=3), 8, hours=12))
        tags = rng.maybe(
            rng.choice([[], [None], [""], ["a", "b"], ["a, b"], ["null"], ["a;vb"]])
        )
        parcel = rng.maybe({"a": rng.maybe(1, 0.5), "b": rng.maybe(1, 0.5)})
        remark = rng.maybe(
            rng.hot("", [" ", f"r{i}", f"r{i}"]), 0.9 if i < 700 else 0.3
        )
        measures = (
            rng.quantity(),
            rng.choice([NAN, 0.0, -0.0, i / 7]),
            rng.maybe(Decimal(i % 9)),
        )
        time_fields = rng.maybe(event_ts and event_ts.date()), event_ts
        rows.append(
            (
                i,
                f"t{min(i, 1498)}",
                *time_fields,
                *rng.product(),
                *measures,
                remark,
                None,
                tags,
                parcel,
                f"b{i // 100}",
                i % 100,
                loaded_at,
            )
        )
    return rows


def _generate_history_rows(rng):
    rows = {}
    for _ in range(700):
        start = rng.time(datetime(2024, 12, 22), 30, days=5)
        end = rng.hot(
            OPEN_END,
            [
                rng.time(start - timedelta(days=5), 8, days=5),
                start + timedelta(seconds=0.5),
            ],
        )
        product = rng.product()
        end = (
            start + timedelta(days=rng.randrange(1, 9))
            if product[0] == "kit" and rng.random() < 0.99
            else end
        )
        key = rng.hot(0, range(-5, 200)) if product[0] != "kit" else rng.randrange(200)
        rows[key, start] = (
            key,
            *product,
            rng.quantity(),
            start,
            end,
            (end == OPEN_END) != (rng.random() < 0.1),
        )
    return list(rows.values())


def _generate_exit_rows(rng):
    times = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:01.9",
        "2025-03-09T02:29:59.000001",
        "2025-03-09T02:30:00Z",
    ]
    times += [
        "2025-03-09T02:30:00.5-00:30",
        "2025-03-09T23:00:00+05:45",
        "1900-01-01T00:00:00",
    ]
    times += [
        "2025-02-30T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00.1234567",
        "",
        17,
        None,
    ]
    rows = []
    for i in range(600):
        name = rng.maybe(rng.hot("hot", ["a", "A", "", "\U0001f600" * 200, "n" * 201]))
        status = rng.maybe(
            rng.choice(["SUCCESS", "FAILED", "FAILED", "failed", "", "s" * 21])
        )
        error = rng.maybe(rng.choice(["", 'said "no"\\\n\tgröße \u2028', f"code {i}"]))
        fields = {
            "notebook_name": rng.hot("a", [name]),
            "status": rng.hot("FAILED", [status]),
            "more": [{"a": "b"}],
        }
        text = json.dumps(
            {
                **fields,
                "start_time": rng.choice(times),
                "end_time": rng.choice(times),
                "error_message": rng.hot({"code": "1"}, [error]),
            }
        )
        malformed = [
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            f"{text},{text}",
            text + "]}",
            "",
            " ",
            "null",
            None,
        ]
        payload = rng.hot(
            rng.choice([*malformed, text.replace('"', "'"), "{}"]), [text, f" {text}\n"]
        )
        reported_at = rng.time(datetime(2025, 3, 8), 300, minutes=15) + timedelta(
            microseconds=rng.hot(1, [0])
        )
        rows.append(
            (
                i * 7 % 601,
                rng.maybe(rng.choice(["r1", "", "r2"])),
                name,
                status,
                payload,
                error,
                reported_at,
            )
        )
    return rng.with_copies(rows)


def _generate_log_rows(rng):
    messages = [
        "",
        "\nx",
        " Row 12\t of  3 \r\nat 5",
        "id 0123ABCD-0000-1111-2222-333344445555f",
        "ΑΣ ٣\u2028b",
    ]
    rows = []
    for i in rng.sample(range(5000), 1500):
        start = rng.maybe(
            rng.time(datetime(2025, 5, 28), 300, minutes=30, microseconds=250_000)
        )
        seconds = rng.choice([-5, 0, 10, 10, 11, 12, 40, 1800.25, 200_000])
        end = rng.maybe(start and start + timedelta(seconds=seconds))
        run_id = rng.hot("hot", ["", *(f"r{n}" for n in range(300))])
        status = rng.choice(
            ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "Failed"]
        )
        name = rng.hot("hot", [f"nb{n}" for n in range(25)] + [f"once{i}"])
        details = (
            rng.maybe(int(seconds)),
            rng.maybe(rng.choice(messages)),
            rng.maybe(datetime(2025, 7, 1), 0.5),
        )
        rows.append((i, run_id, name, status, start, end, *details))
    return rows + [(5000 + i, *row[1:]) for i, row in enumerate(rows[:100])]


def write_tables(output_dir, *, empty=False):
    rng = _RandomDataGenerator(7)
    archive_rows = _generate_archive_rows(rng)
    keys = {
        "depot_balances": ["ID"],
        "resent": ["id", "K", "id"],
        "retyped": ["nope"],
        "widened": ["id"],
    }
    keys |= {
        "ruined": ["id"],
        "no rows": ["id"],
        "no_files": [],
        "gone": ["id"],
        "Resent": None,
        None: ["id"],
    }
    snapshots = [
        (
            rng.time(datetime(2025, 7, 8), 6, days=7),
            *rng.product(),
            rng.quantity(),
            rng.time(datetime(2025, 8, 1), 50, days=1),
        )
        for _ in range(700)
    ]
    tables = {
        "lake_files": [
            (path, rng.time(datetime(2025, 1, 1), 99, days=1), data)
            for path, data in lake().items()
        ],
        "registry_settings": [
            (0, "resent", ["k"], "x"),
            *[(i, *entry) for i, entry in enumerate(keys.items(), 1)],
        ],
        "archive_entries": archive_rows,
        "scan_records": _generate_scan_records(rng, archive_rows),
        "sku_history": _generate_history_rows(rng),
        "sku_source": rng.with_copies(
            [(*rng.product(), rng.quantity()) for _ in range(150)]
            + [("n", "e", "w", 1)]
        ),
        "sku_snapshots": rng.with_copies(snapshots),
        "notebook_exits": _generate_exit_rows(rng),
        "execution_log": _generate_log_rows(rng),
    }
    mtimes = {
        path: mtime for path, mtime, _ in tables["lake_files"] if "types" not in path
    }
    updated_at = datetime(2025, 7, 1)
    tables["lake_files_later"] = [
        (path, mtimes.get(path, updated_at), data)
        for path, data in build_updated_lake_files().items()
    ]
    tables = {name: make_arrow_table(name, rows) for name, rows in tables.items()}
    tables["stock_ledger"] = make_arrow_table(LEDGER_SCHEMA, _generate_ledger_rows(rng))
    for name in (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
    ):
        columns = {
            "id": [1, 2, 3],
            "text": ["a", "A", "a "],
            "nan": [NAN, NAN, 1],
            "zero": [0.0, -0.0, NAN],
        }
        tables[name] = pa.table({**columns, "gap": [1, 1, None]})
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
