"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the names, passwords, card numbers and deliberately malformed
JSON. Values are sampled from short lists to produce key collisions, timestamp ties and duplicates.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.schemas import (
    CHART_FIELDS,
    MARKET_FIELDS,
    MESSAGE_SCHEMA,
    SOURCE_USER_SCHEMA,
    STORED_USER_SCHEMA,
)

INT_MAX = 2**31 - 1
START = datetime(2025, 3, 8, tzinfo=timezone.utc)
UUID = "00000000-0000-4000-8000-00000000000"

_NUMBERS = [
    "000-000-000",
    "12345678",
    "123456789",
    "(123) 456 789",
    "0123456789",
    "٩٨٧٦٥٤٣٢١",
    "",
]
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    'say "hi"\\',
    "two\nlines",
    "\u2028",
    "\U0001f600",
    "Ａ",
    "007",
]
_LEAF_VALUES = {
    "id": [999, 1000, 1000, 9999, 10000, -1, INT_MAX],
    "uid": [
        *(UUID + suffix for suffix in "0123aA"),
        f"{UUID}b\n",
        "",
        "Ａ",
        "\U0001f600",
        *"pqrstu",
    ],
    "first_name": ["Ana", " ana ", "Ána", "An", "Anna", "", "\U0001f600na"],
    "last_name": ["Lee", "LEE", "Le e", "Lée", "", "Lee\t"],
    "username": ["Ana.lee", ".", "x"],
    "email": ["Ana.lee@example.com", "x" * 70, "x" * 69 + "y"],
    "gender": ["Male", "Female", "Non-binary", "male", ""],
    "date_of_birth": [
        date(1500, 3, 1),
        date(1925, 3, 31),
        date(2000, 2, 29),
        date(2015, 4, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
    ],
    "title": [
        "b2b cargo/kite keeper's aide",
        "ÉCOLE\tchef",
        "",
        "a",
        "Ａ",
        "\U0001f600x",
    ],
    "country": [
        "Côte",
        "Co\u0302te",
        " CÔTE\r\n",
        "a  b",
        "A\tb",
        "",
        " ",
        "\u00a0",
        "null",
    ],
    "lat": [20.0, 50.0, 19.999, 20.5, 21.5, 22.0, 0.0, -0.0],
    "lng": [-130.0, -70.0, -70.5, -71.0, -69.999, 1e-7],
    "plan": ["Gold", "Silver", "gold", ""],
    "status": ["Active", "Inactive", "active"],
}
_INVALID_VALUES = [
    *(
        "7",
        "0000001234",
        "1234\n",
        "",
        "29/02/2000",
        "30/02/2000",
        "2001-02-29",
        "19900101",
    ),
    *(
        7,
        7.0,
        -2,
        2**31,
        2**63,
        True,
        None,
        [],
        [{"uid": "inner"}],
        {},
        {"title": "deep"},
    ),
    '{"country": "quoted"}',
]
_EXTRA_FIELD_NAMES = [
    "ID",
    "Uid",
    "a.b",
    "a",
    "x`y",
    "",
    "address.city",
    "tags",
    "a: INT<",
]
_MALFORMED_PAYLOADS = [
    *(
        b"",
        b" ",
        b"{}",
        b" { } ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"uid": "p"}]',
        b"tru",
    ),
    *(
        b'{"uid": "p", "id": tru}',
        b'{"uid": "p", "email": "\\u12", "id": 1}',
        b'{"uid": "p"',
    ),
    *(b'{"uid": "p", "address": {"country": nul}}', b"\xff\xfe", b"<html>"),
]
_SONGS = ["A - x", " A  - y - z", "a - x", " - x", "B - ", "no separator", "", "Ａ - x"]
_CHART_VALUES = {
    "pos_change": ["=", "+1", "-1", "NEW", ""],
    "artist_and_title": [*_SONGS, "\U0001f600 - x", *(f"C{n} - x" for n in range(6))],
    "peak": ["3", "1(x5)", "007", " 7", "-2", "", "٣"],
    "pts_change": [-(2**63), 0, 2**63 - 1],
    "pos_ch": [5],
}
_OFFSETS = [
    timedelta(minutes=m, microseconds=u) for m in (0, 10, 30, 60) for u in (-1, 0, 0, 1)
]

_SCHEMAS = {
    "api_requests": "request_id bigint, collector string, requested_at timestamp, url string,"
    " headers array<struct<header_name string, header_value string>>",
    "api_responses": "response_id bigint, request_id bigint, attempt int, finished_at timestamp,"
    " elapsed_ms int, http_status int, failure string, body string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
    " props string",
    "chart_rows": "chart_name string, chart_date date, "
    + ", ".join(
        f"{field.column} {'string' if field.column == 'peak' else field.data_type.simpleString()}"
        for field in CHART_FIELDS
    ),
}


def write_dataset(output_dir: Path, size: int, seed: int = 0) -> str:
    """Write all tables with about ``size`` rows each. Parsing the DDL needs an active SparkSession."""
    generator = _EdgeCaseGenerator(seed)
    user_topics = ["dev_api_data"] * 4 + ["Dev_API_Data", "a/b=c%20", "daily", ""]
    requests = [generator.request(request_id) for request_id in range(size // 4)]
    tables = {
        "raw_users": generator.repeated(
            [generator.record(STORED_USER_SCHEMA) for _ in range(size)]
        ),
        "user_records": generator.repeated(
            [generator.record(SOURCE_USER_SCHEMA) for _ in range(size)]
        ),
        "user_messages": generator.log(
            size,
            user_topics,
            _LEAF_VALUES["uid"],
            lambda: generator.record(SOURCE_USER_SCHEMA),
        ),
        "chart_messages": generator.log(
            size, ["daily", "daily", "x"], ["c", ""], generator.chart_message
        ),
        "chart_rows": generator.repeated([generator.chart_row() for _ in range(size)]),
        "api_requests": requests,
        "api_responses": generator.repeated(
            [generator.response(n, requests) for n in range(size // 2)]
        ),
        "events": generator.repeated([generator.event() for _ in range(size)]),
    }
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in _SCHEMAS.items()}
    schemas |= {"raw_users": STORED_USER_SCHEMA, "user_records": SOURCE_USER_SCHEMA}
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(schemas.get(name, MESSAGE_SCHEMA))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def repeated(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def instant(self) -> datetime:
        return (
            START
            + timedelta(days=self.choice([0, 1, 2, 8, 9, 16]))
            + self.choice(_OFFSETS)
        )

    def record(self, schema: StructType) -> dict:
        return {field.name: self.maybe(self._values(field)) for field in schema}

    def _values(self, field) -> list:
        if isinstance(field.dataType, StructType):
            return [self.record(field.dataType)]
        if field.name.endswith("_number"):
            return _NUMBERS if self.random() < 0.05 else [str(self.randrange(10**12))]
        return _LEAF_VALUES.get(field.name, _TEXTS)

    def spoilt(self, record: dict) -> dict:
        fields = {}
        for name, value in record.items():
            rand = self.random()
            if rand < (0.15 if name in ("id", "date_of_birth") else 0.02):
                fields[name] = self.choice(_INVALID_VALUES)
            elif rand < 0.97:
                name = "coordinate" if name == "coordinates" and rand < 0.4 else name
                fields[name] = self.spoilt(value) if isinstance(value, dict) else value
        while self.random() < 0.1:
            fields[self.choice(_EXTRA_FIELD_NAMES)] = self.choice(
                [*_INVALID_VALUES, {"b": 1}]
            )
        return fields

    def as_json(self, value) -> str:
        json_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.choice([None, 1]),
        }
        return json.dumps(value, default=date.isoformat, **json_options)

    def log(
        self, size: int, topics: list[str], keys: list[str], make_record
    ) -> list[dict]:
        producer_records = []
        for _ in range(size):
            key = self.maybe(keys)
            value = self.as_json(self.spoilt(make_record())).encode()
            producer_records.append(
                {
                    "topic": self.choice(topics),
                    "msg_ts": self.instant(),
                    "msg_key": (
                        self.choice([None, b"\xff"]) if key is None else key.encode()
                    ),
                    "msg_value": self.maybe(
                        [value] * 5 + [self.choice(_MALFORMED_PAYLOADS)]
                    ),
                }
            )
        messages, offset = [], 2**16 - 50
        for index, record in enumerate(self.repeated(producer_records)):
            offset += self.choice([1] * 8 + [2, 2**17])
            log_position = {"msg_partition": self.randrange(2), "msg_offset": offset}
            messages.append(
                {"message_id": (index - 5) * 1000, **log_position, **record}
            )
        return messages

    def chart_row(self) -> dict:
        int_values = [1, 1, 2, 3, 0, -INT_MAX, INT_MAX]
        row = {
            f.column: self.maybe(_CHART_VALUES.get(f.column, int_values))
            for f in CHART_FIELDS
        }
        row[MARKET_FIELDS[0].column] = None
        chart_date = START.date() + timedelta(
            days=self.choice([0, 1, 2, 3, 5, 9, 10, 11])
        )
        return {
            "chart_name": self.choice(["c", "c", "C", ""]),
            "chart_date": chart_date,
            **row,
        }

    def chart_message(self) -> dict:
        row = self.chart_row()
        row["peak"] = self.choice([row["peak"], row["pos"]])
        return {field.wire_name: row[field.column] for field in CHART_FIELDS}

    def request(self, request_id: int) -> dict:
        url_suffix = self.choice(
            ["s", "s?count=2", "s?a=1&count=3", "s?count=0", "s?count=x", ""]
        )
        return {
            "request_id": request_id,
            "collector": self.choice(["a", "A", ""]),
            "requested_at": self.instant(),
            "url": f"http://api.example/user{url_suffix}",
            "headers": self.maybe(
                [[], [{"header_name": "Accept", "header_value": None}]]
            ),
        }

    def response(self, index: int, requests: list[dict]) -> dict:
        request = self.choice(requests)
        user = self.spoilt(self.record(SOURCE_USER_SCHEMA))
        elements = self.choices(
            [user, user, user, *self.sample(_INVALID_VALUES, 2)], k=3
        )
        malformed_body = self.choice(_MALFORMED_PAYLOADS).decode(errors="replace")
        return {
            "response_id": -index,
            "request_id": request["request_id"] if self.random() < 0.9 else -1,
            "attempt": self.randint(1, 2),
            "finished_at": request["requested_at"] + self.choice(_OFFSETS),
            "elapsed_ms": self.maybe([0, 5, 5, 9, 10_000]),
            "http_status": self.maybe([200, 200, 200, 399, 400]),
            "failure": None,
            "body": self.maybe(
                [f"\n{self.as_json(elements)}"] * 2
                + [self.as_json(user), malformed_body]
            ),
        }

    def event(self) -> dict:
        timestamps = [
            datetime(2025, 3, 9, 2, 30, 0, 1),
            datetime(1500, 1, 1),
            datetime(1969, 12, 31),
        ]
        return {
            "event_id": self.randrange(5),
            "ts": self.maybe(timestamps),
            "user_id": self.maybe([0, -(2**63)]),
            "event_type": self.maybe(_TEXTS),
            "value": self.maybe(
                [0.1, 1e-300, 1e22, float("nan"), float("inf"), float("-inf")]
            ),
            "props": self.maybe(['{"k": 1.50}', "{oops", ""]),
        }
