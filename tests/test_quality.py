import pytest

from keelsync.cursor import Cursor
from keelsync.errors import ConstraintViolation, QualityCheckFailed
from keelsync.layout import CLIENTS, EVENT_COLUMNS, EVENTS, Layout
from keelsync.operators.quality import enforce_constraints, enforce_quality_gate
from tests.building import FIVE_EVENTS, at, clients, event, events


@pytest.mark.parametrize("rows", [[], FIVE_EVENTS, [event(1, "09:00", payload=None)]])
def test_valid_tables_pass_quality_gate(spark, rows):
    assert enforce_quality_gate(events(spark, rows), EVENTS) == (
        len(rows),
        0,
        0,
        "passed",
    )


@pytest.mark.parametrize("repeated", [-(2**63), -1, 0, 63, 64, 2**63 - 1])
def test_detects_single_duplicate_among_adjacent_keys(spark, repeated):
    rows = [event(key, "09:00") for key in [-(2**63), *range(-130, 130), 2**63 - 1]]
    assert enforce_quality_gate(events(spark, rows), EVENTS).total_rows == 262
    with pytest.raises(QualityCheckFailed, match=f"{{{repeated}: 2}}"):
        enforce_quality_gate(events(spark, [*rows, event(repeated, "10:00")]), EVENTS)


def test_two_null_keys_fail_as_duplicates(spark):
    with pytest.raises(QualityCheckFailed, match="repeated") as exc_info:
        enforce_quality_gate(
            events(spark, [event(None, "09:00"), event(None, "10:00")]), EVENTS
        )
    assert exc_info.value.report == (2, 1, 2, "duplicate_keys")


def test_row_with_null_key_and_null_watermark_is_counted_once(spark):
    with pytest.raises(
        QualityCheckFailed, match="^2 rows have a null event_id or updated_ts"
    ):
        enforce_quality_gate(
            events(spark, [event(None, None), event(1, None), event(2, "09:00")]),
            EVENTS,
        )


def test_error_lists_only_ten_lowest_duplicate_keys(spark):
    rows = [event(key, "09:00") for key in [None, *range(100, 112)]] * 3
    with pytest.raises(QualityCheckFailed) as exc_info:
        enforce_quality_gate(events(spark, rows), EVENTS)
    assert str(exc_info.value).startswith("13 values")
    assert str(exc_info.value).endswith(str(dict.fromkeys(range(100, 110), 3)))


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (event(5, "10:00"), "1 of primary_key on event_id"),
        (event(6, "10:00", payload=None), "1 of not_null on payload"),
        (event(None, "10:00"), "1 of not_null on event_id"),
    ],
)
def test_load_with_constraint_violation_is_rejected(spark, row, message):
    with pytest.raises(ConstraintViolation, match=message):
        enforce_constraints(events(spark, [*FIVE_EVENTS, row]), EVENTS)


def test_allows_empty_strings_and_nulls_in_optional_columns(spark):
    layout = Layout.declare(
        EVENT_COLUMNS, "event_id", "updated_ts", optional=["event_ts"]
    )
    batch = enforce_constraints(events(spark, [(1, None, "", at("09:00"))]), layout)
    assert (batch.row_count, batch.cursor) == (1, (at("09:00"), 1))


def test_enforce_constraints_supports_layout_without_watermark(spark):
    batch = enforce_constraints(clients(spark, {1: "1", 2: "1"}), CLIENTS)
    assert (batch.row_count, batch.cursor) == (2, Cursor())
