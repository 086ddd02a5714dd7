"""Small edge-case versions of the standard tables, with ties, nulls, hot keys and extreme values.

All data is synthetic, and much of the text is intentionally malformed.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelsync.sources.dataset import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, value double",
}

KEYS = [
    -(2**63),
    -129,
    -128,
    -1,
    *range(0, 400, 3),
    2**32,
    2**53 + 1,
    2**63 - 2,
    2**63 - 1,
]
PAYLOADS = [
    "",
    " ",
    "null",
    "[1, 2]",
    '"order"',
    "O'Brien; DROP TABLE x --",
    "Привет 😀",
    "\uffff\x00",
    "😀",
    "line\nbreak\r\n",
    "{}",
    '{"k":69}',
    '{"type":"order"',
    '{"type":"order"} tail',
    "{'type':'order'}",
    '{"type":"Order","amount":5}',
    '{"TYPE":"order"}',
    '{"type":["order"]}',
    '{"type":7,"":null}',
    '{"type":" order "}',
    '{"nested":{"type":"order"}}',
    ' {"type" : "order", "amount": 1.005}\n',
    '{"type":"\\u006frder","amount":-2.675}',
    '{"type":"order","amount":"12.50"}',
    '{"type":"order","amount":1e9}',
    '{"type":"order","amount":999999999.995}',
    '{"type":"order","amount":2.5e-1,"gift":true}',
    '{"type":"order","amount":1e300}',
    '{"type":"order","amount":1e-999999999}',
    '{"type":"visit","type":"order","amount":1,"amount":null}',
    '{"type":"order","type":"visit","tags":{"a":1,"a":2}}',
    json.dumps({"type": "order", "note": 'a "long" \\ note ' * 5_000}),
]
ZONES = [
    *["Europe/Berlin"] * 8,
    "europe/berlin",
    "Europe/Berlin ",
    " UTC",
    "",
    " ",
    "Europa/Köln",
    'a,"b"\\',
    "two\nlines",
    "carriage\r\nreturn\r",
    "../%41=",
    "#comment",
    "nul\x00",
    "\\N",
    "\ufeffmark\u2028",
    "null",
    '""',
    "__HIVE_DEFAULT_PARTITION__",
    "z" * 400,
]
_VALID_TIMESTAMP_STRINGS = [
    "2026-03-29",
    "2026-03-29 02:30:00",
    "2026-03-29T02:30:00.5",
    "2026-03-08 02:15:00.123456",
    "1582-10-10 00:00:00",
]
_BAD_TIMESTAMP_STRINGS = [
    "",
    "2026-02-30",
    "2026-3-9",
    "2026-03-29 24:00:00",
    "2026-03-29 10:00:60",
    "2026-03-29 10:00",
    "2026-03-29 10:00:00.1234567",
    "2026-03-29 10:00:00Z",
    " 2026-03-29",
    "2026-03-29\n",
    "0000-01-01",
    "now",
    20260329,
    True,
    None,
]
_BAD_KEYS = [
    "+5",
    " 5",
    "5\n",
    "٥",
    "",
    "1e2",
    5.0,
    12.5,
    2**63,
    str(-(2**63) - 1),
    True,
    [5],
    None,
]
_BAD_LINES = [
    "",
    "# resumed",
    "[]",
    "{",
    '{"event_id":1}{"event_id":2}',
    "\t%0A\r\n",
    "\ufeff{}",
]
_JOBS = ["main", "main", "main", "Main", "", "nightly/eu"]
# Includes the US and European daylight saving time (DST) transitions.
_DAYS = [datetime(2026, 3, day, 2) for day in (6, 8, 14, 20, 28, 29)]


class _EdgeCaseGenerator:
    def __init__(self, seed: int, days: Sequence[datetime]):
        self.days = days
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def time(self) -> datetime:
        minutes = self.pick([0, 0, 10, 20, 20, 40])
        microseconds = self.pick([0, 0, 0, 1, -1])
        return self.pick(self.days) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-5, 5 * count), count)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=20) + [rows[0]] * 30

    def event(self, key: int) -> tuple:
        event_ts = self.pick(
            [datetime(1969, 12, 31, 23, 59, 59, 999_999), _DAYS[0], self.time()]
        )
        return key, event_ts, self.pick(PAYLOADS), self.time()

    def record(self, null_rate: float) -> tuple:
        key = 0 if self.random.random() < 1 / 3 else self.pick(KEYS)
        _, event_ts, payload, updated_ts = self.event(key)
        values = (key, event_ts, self.pick([payload, "same"]), updated_ts)
        return tuple(self.maybe(value, null_rate) for value in values)

    def client(self, key: int) -> tuple:
        scores = [
            "50.00",
            "50.00",
            "0.00",
            "-0.01",
            "99999999.99",
            "-99999999.99",
            "71.25",
        ]
        return key, Decimal(self.pick(scores)), self.pick(ZONES)

    def export_line(self) -> str:
        fields = [
            (
                "event_id",
                self.pick([self.pick(KEYS), str(self.pick(KEYS)), 0, "-0", "007"]),
            ),
            ("event_ts", self.pick(_VALID_TIMESTAMP_STRINGS)),
            (
                "payload",
                self.pick(
                    [*PAYLOADS, "true", True, False, 404, 1.5, {"b": ["s"], "a": 1}]
                ),
            ),
            ("updated_ts", self.pick(_VALID_TIMESTAMP_STRINGS)),
        ]
        invalid_fields = [
            ("event_id", self.pick(_BAD_KEYS)),
            ("event_ts", self.pick(_BAD_TIMESTAMP_STRINGS)),
            ("updated_ts", self.pick(_BAD_TIMESTAMP_STRINGS)),
            ("payload", None),
            ("EVENT_ID", 1),
            ("", 1),
            ('say "end"', 0),
        ]
        fields += self.random.sample(invalid_fields, self.pick([0, 1, 2, 3]))
        self.random.shuffle(fields)
        members = (f"{json.dumps(name)}:{json.dumps(value)}" for name, value in fields)
        line = self.pick([",", ",\n\t"]).join(list(members)[self.pick([0, 0, 0, 1]) :])
        return self.pick([*["{" + line + "}"] * 9, self.pick(_BAD_LINES)])

    def cursor_text(self) -> str | None:
        valid = {
            "last_watermark": self.maybe(str(self.time())),
            "last_key": self.maybe(self.pick(KEYS)),
        }
        mutated = valid | self.pick(
            [
                {
                    "last_watermark": self.pick(
                        _BAD_TIMESTAMP_STRINGS + _VALID_TIMESTAMP_STRINGS
                    )
                },
                {"last_key": self.pick(_BAD_KEYS)},
            ]
        )
        duplicate_key = '{"last_key": "5", "why": 1, ' + json.dumps(valid)[1:]
        malformed = self.pick([None, "{}", *_BAD_LINES])
        return self.pick(
            [*[json.dumps(valid)] * 4, json.dumps(mutated), duplicate_key, malformed]
        )

    def attempt(self, attempt_id: int) -> tuple:
        started_ts = self.time()
        return (
            attempt_id,
            self.pick(_JOBS),
            self.time(),
            self.pick(["load", "load", "load", "check", "save", "Load"]),
            self.pick([1, 1, 1, 2, 13]),
            started_ts,
            self.maybe(
                started_ts + timedelta(seconds=self.pick([-1, 0, 0, 0.5, 600, 7_200]))
            ),
            self.pick([*["success"] * 5, *["failed"] * 4, "running", "FAILED", None]),
            self.maybe(self.pick([0, 0, 0, 0, 3, 5, 6, 9_999, 10_000])),
            self.maybe(self.pick(["", "timed out\nat line 1"]), 0.5),
        )


def generate_edge_case_tables(
    seed: int, days: Sequence[datetime] = _DAYS
) -> dict[str, list[tuple]]:
    gen = _EdgeCaseGenerator(seed, days)
    source = [gen.event(key) for key in KEYS if gen.random.random() < 0.85]
    replicated = {row[0]: row for row in source if gen.random.random() < 0.6}
    updated = {
        key: (*row[:3], gen.time()) for key, row in replicated.items() if key % 5 == 0
    }
    destination = [
        (replicated | updated).get(key) or gen.event(key)
        for key in [*KEYS, 1, 2, 4]
        if gen.random.random() < 0.7
    ]
    tied_ts = days[-1]
    return {
        "src_events": [
            (*row, gen.maybe(gen.pick([0, gen.pick(KEYS)]))) for row in source
        ],
        "dst_events": [(*row, gen.pick([None, "", "seen"])) for row in destination],
        "replica_events": gen.with_copies(
            [(*gen.record(0.08), gen.time()) for _ in range(200)]
        ),
        "event_feed": gen.with_copies(
            [
                (n, gen.pick(range(90)), gen.time(), *gen.record(0.03))
                for n in gen.ids(300)
            ]
        ),
        "export_lines": [
            (n, gen.pick(["a.jsonl", "", "b\tc/ü.jsonl"]), gen.export_line())
            for n in gen.ids(400)
        ],
        "scored_clients": [
            gen.client(key) for key in KEYS if gen.random.random() < 0.7
        ],
        "client_rescores": gen.with_copies(
            [
                (
                    n,
                    *map(gen.maybe, gen.client(gen.pick([0, gen.pick(KEYS)]))),
                    gen.time(),
                )
                for n in gen.ids(120)
            ]
        ),
        "sync_cursors": [
            ("main", tied_ts, 150),
            ("same_as_main", tied_ts, 150),
            ("watermark_only", tied_ts, None),
            ("key_zero", tied_ts, 0),
            ("key_only", None, 150),
            ("unset", None, None),
            ("on_a_row", source[0][3], source[0][0]),
            ("ahead", datetime(2030, 1, 1), 0),
        ],
        "task_attempts": [gen.attempt(n) for n in gen.ids(900)],
        "cursor_commits": [
            (n, gen.pick(_JOBS), gen.maybe(gen.time()), gen.time(), gen.cursor_text())
            for n in gen.ids(400)
        ],
        "orders": [(key, gen.maybe(1.5), gen.maybe(gen.time())) for key in KEYS],
        "events": gen.with_copies([(key, gen.maybe(gen.time()), None) for key in KEYS]),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
