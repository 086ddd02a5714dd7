import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelsync.cursor import Cursor
from keelsync.errors import CursorDecodeError
from keelsync.layout import EVENTS, Layout
from keelsync.operators import extract, pivots
from keelsync.operators.extract import (
    extract_batch,
    compute_batch_cursors,
    find_batch_end,
)
from tests.building import FIVE_EVENTS, at, event, events, feed
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.mark.parametrize(
    ("cursor", "size", "expected"),
    [
        (Cursor(), 10_000, [1, 2, 3, 4, 5]),
        (Cursor(), None, [1, 2, 3, 4, 5]),
        (Cursor(), 5, [1, 2, 3, 4, 5]),
        pytest.param(Cursor(), 3, [1, 2, 3], id="ends inside a tie"),
        pytest.param(Cursor(at("09:20"), 3), 100, [4, 5], id="starts inside a tie"),
        pytest.param(
            Cursor(at("09:20")), 100, [5], id="a watermark alone skips the tie"
        ),
        pytest.param(Cursor(at("09:20"), 0), 100, [3, 4, 5], id="zero is a key"),
        pytest.param(
            Cursor(None, 3), 100, [1, 2, 3, 4, 5], id="a key alone means nothing"
        ),
        (Cursor(at("09:40"), 5), 100, []),
    ],
)
def test_extract_batch_returns_rows_after_cursor(spark, cursor, size, expected):
    batch_df = extract_batch(events(spark, FIVE_EVENTS), EVENTS, cursor, size)
    assert collect_sorted_values(batch_df, "event_id") == expected


@pytest.mark.parametrize("max_pairs_to_sort", [20, 1_000], ids=["sliced", "probed"])
@pytest.mark.parametrize("size", [1, 40, 777, 2_000])
def test_find_batch_end_matches_full_sort(spark, monkeypatch, size, max_pairs_to_sort):
    # Use few pivots to force several search iterations, as on a very large table.
    monkeypatch.setattr(pivots, "MAX_PIVOTS", 7)
    choice = random.Random(size).choice
    rows = [
        event(key, choice(["09:00", "09:00", f"10:{key % 60:02d}"]))
        for key in range(2_000)
    ]
    batch_end = find_batch_end(
        events(spark, rows), EVENTS, Cursor(), size, max_pairs_to_sort
    )
    assert batch_end == sorted((row[3], row[0]) for row in rows)[size - 1]


def test_underestimated_bound_does_not_truncate_batch(spark, monkeypatch):
    monkeypatch.setattr(extract, "likely_bound", lambda *_: Cursor(at("09:05"), 1))
    assert find_batch_end(events(spark, FIVE_EVENTS), EVENTS, Cursor(), 3) == (
        at("09:20"),
        3,
    )


def test_find_batch_end_terminates_on_duplicate_cursor_pairs(spark):
    source_df = events(spark, [event(1, "09:00")] * 50)
    assert find_batch_end(source_df, EVENTS, Cursor(), 10, max_pairs_to_sort=5) == (
        at("09:00"),
        1,
    )


def test_null_watermarks_sort_last(spark):
    source_df = events(spark, [event(0, None), *FIVE_EVENTS])
    assert collect_sorted_values(
        extract_batch(source_df, EVENTS, Cursor(), 5), "event_id"
    ) == [1, 2, 3, 4, 5]
    assert 0 in collect_sorted_values(
        extract_batch(source_df, EVENTS, Cursor(), 6), "event_id"
    )


def test_batch_size_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one row"):
        extract_batch(events(spark, FIVE_EVENTS), EVENTS, Cursor(), 0)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([event(1, "09:00"), event(3, "09:20"), event(4, "09:20")], (at("09:20"), 4)),
        ([event(9, "10:00"), event(6, "10:05")], (at("10:05"), 6)),
        ([event(None, "10:00"), event(7, None)], (None, None)),
    ],
)
def test_batch_cursor_is_max_watermark_key_pair(spark, rows, expected):
    cursors_df = compute_batch_cursors(
        feed(spark, dict(enumerate(rows))), EVENTS, "batch_id"
    )
    assert collect_sorted_rows(cursors_df) == [(1, len(rows), *expected)]


def test_cursor_json_format():
    expected_json = '{"last_watermark": "2026-01-01 09:40:00", "last_key": 5}'
    assert Cursor(at("09:40"), 5).to_json() == expected_json
    assert Cursor.from_json("{}", EVENTS) == Cursor()


@given(st.none() | st.datetimes(), st.none() | st.integers(-(2**63), 2**63 - 1))
def test_event_cursor_round_trips_through_json(watermark, key):
    assert Cursor.from_json(Cursor(watermark, key).to_json(), EVENTS) == (
        watermark,
        key,
    )


@pytest.mark.parametrize(
    ("type_name", "watermark"),
    [
        ("date", date(2026, 1, 1)),
        ("bigint", 7),
        ("decimal(9, 2)", Decimal("1.50")),
        ("timestamptz", datetime(2026, 10, 25, 0, 30, tzinfo=UTC)),
    ],
)
def test_other_cursor_types_round_trip_through_json(type_name, watermark):
    layout = Layout.declare(
        [("name", "text"), ("changed", type_name)], "name", "changed"
    )
    assert Cursor.from_json(Cursor(watermark, "O'Brien").to_json(), layout) == (
        watermark,
        "O'Brien",
    )


# These inputs are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "[]",
        '{"last_watermark": ',
        '{"last_watermark": "last night"}',
        '{"last_watermark": 20260101}',
        '{"last_watermark": "2026-01-01 09:00:00+02:00"}',
        '{"last_key": "none"}',
        '{"last_key": 1.5}',
        '{"last_key": true}',
    ],
)
def test_malformed_cursor_raises_decode_error(text):
    with pytest.raises(CursorDecodeError):
        Cursor.from_json(text, EVENTS)
