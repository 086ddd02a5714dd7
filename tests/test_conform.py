"""Schema conformance and strict JSON parsing. Inputs are synthetic, most deliberately malformed."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelsync.functions import json_values as js
from keelsync.layout import EVENTS, Layout
from keelsync.operators.conform import conform, conform_json, project
from keelsync.session import create_local_dataframe
from tests.awkward import PAYLOADS
from tests.building import at
from tests.comparing import collect_sorted_rows

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
MALFORMED_JSON_OBJECTS = [
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    "{a:1}",
    "{12 :1}",
    '{"a":1.}',
    '{"a":.5}',
    '{"a":+1}',
    '{"a":--1}',
    '{"a":"x\\\n"}',
    '{"a":1} // note',
    '{"a":"tab\there"}',
    '{"b":"x\t,"a":1}',
    '{"b":"\\x"}',
    '{"a":1},{"end":0}]}',
    '{"a":1}],"items":[{"a":2}',
    '{"a":1}],"b":[2',
    '{"a":1},{"b":2}',
    '{"a":1},null',
    '{"end":0,"corrupt":1,"items":2}',
    '{"a":"' + '\\"' * 30_000,
]


def reference_parse_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_mutations(count: int) -> list[str]:
    rng = random.Random(0)
    texts = []
    for _ in range(count):
        chars = list(
            '{"a":"x\\"y\\\\", "b":[1,{"c":null}],"a\\n":-1.5e3,"d":true,"":{}}'
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]":,\\ a0\n', ""]
            )
        texts.append("".join(chars))
    return texts


def test_json_objects_types_and_strings_match_strict_parser(spark):
    texts = [*PAYLOADS, *MALFORMED_JSON_OBJECTS, *generate_mutations(5_000)]
    raw_df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    parsed_df = js.with_json_fields(
        js.with_json_types(raw_df, "text", "kinds"), "text", ["a"], "fields"
    )
    parsed_df = parsed_df.withColumn("string", js.string_value(F.col("fields.a")))
    for text, json_types, fields, string_value in parsed_df.collect():
        expected = reference_parse_object(text)
        if expected is None:
            assert (json_types, fields) == (None, None), text
        else:
            assert json_types == {
                name: JSON_TYPE_NAMES[type(value)] for name, value in expected.items()
            }, text
            assert fields is not None, text
            assert string_value == (
                expected["a"] if json_types.get("a") == "string" else None
            ), text


def test_export_values_are_cast_to_declared_types(spark):
    valid_record = {
        "event_id": "-7",
        "event_ts": "2026-01-01",
        "updated_ts": "2026-01-01T09:00:00.25",
    }
    payloads = {
        "  x ": "  x ",
        "true": "true",
        "1": True,
        "0": False,
        '{"s":["s",1]}': {"s": ["s", 1]},
    }
    lines = [
        (json.dumps(valid_record | {"payload": value}),) for value in payloads.values()
    ]
    parsed_df = conform_json(
        create_local_dataframe(spark, lines, "line_text string"), EVENTS
    )
    assert collect_sorted_rows(parsed_df, *EVENTS.columns, "verdict") == [
        (-7, at("00:00"), text, at("09:00:00.25"), "accepted")
        for text in sorted(payloads)
    ]


@pytest.mark.parametrize(
    "value", ["12345678.90", "-0", '[0.0001,{"1s":1E+400,"s":"2s"},true]']
)
def test_payload_numeric_literals_are_preserved_verbatim(spark, value):
    line = f'{{"payload": {value.replace(",", " , ")} }}'
    parsed_df = conform_json(
        create_local_dataframe(spark, [(line,)], "line_text string"), EVENTS
    )
    assert collect_sorted_rows(parsed_df, "payload") == [(value,)]


def test_conform_json_parses_int_date_decimal_and_boolean(spark):
    columns = [
        ("id", "INT"),
        ("day", "Date"),
        ("price", "numeric(5,2)"),
        ("paid", "boolean"),
    ]
    lines = [
        ('{"id": 1, "day": "2026-01-31", "price": 1.255, "paid": true}',),
        ('{"id": 2, "day": "2026-01-31", "price": 1000, "paid": "true"}',),
    ]
    layout = Layout.declare(columns, key="id")
    parsed_df = conform_json(
        create_local_dataframe(spark, lines, "line_text string"), layout
    )
    assert collect_sorted_rows(parsed_df, *layout.columns, "bad_values", "verdict") == [
        (1, date(2026, 1, 31), Decimal("1.26"), True, 0, "accepted"),
        (2, date(2026, 1, 31), None, None, 2, "bad_value"),
    ]


def test_conform_drops_extra_columns_and_fills_missing_with_null(spark):
    df = create_local_dataframe(
        spark, [("x", True, 1)], "extra string, payload boolean, EVENT_ID int"
    )
    assert conform(df, EVENTS).columns == EVENTS.columns
    assert collect_sorted_rows(conform(df, EVENTS)) == [(1, None, "1", None)]
    with pytest.raises(ValueError, match="event_ts.*updated_ts"):
        project(df, EVENTS)


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ([("id", "money")], "unknown type"),
        ([("id", "bigint"), ("id", "text")], "declared twice"),
        ([("other", "bigint")], "not among the declared"),
    ],
)
def test_invalid_layout_is_rejected_at_declaration(columns, message):
    with pytest.raises(ValueError, match=message):
        Layout.declare(columns, key="id")
