"""Incremental sync cursor: the (watermark, key) pair of the last source row a job has read."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from typing import Any, NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from keelsync.errors import CursorDecodeError
from keelsync.layout import Layout


def _parse_naive_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is not None or not text.startswith(parsed.date().isoformat()):
        raise ValueError(
            f"{text!r} is not a time without a zone, written as YYYY-MM-DD HH:MM:SS"
        )
    return parsed


# Supported cursor column types, mapped to their string parsers.
_PARSERS_BY_TYPE = {
    ShortType: int,
    IntegerType: int,
    LongType: int,
    DoubleType: float,
    DecimalType: Decimal,
    StringType: str,
    DateType: date.fromisoformat,
    TimestampNTZType: _parse_naive_datetime,
    TimestampType: lambda text: datetime.fromisoformat(text).astimezone(UTC),
}


class Cursor(NamedTuple):
    """A position in a table ordered by (watermark, key).

    A cursor with no watermark precedes every row, even if it has a key. One with a watermark but
    no key follows every row at that watermark. With both set, the key breaks watermark ties.
    """

    watermark: Any = None
    key: Any = None

    @classmethod
    def of(cls, watermark: Any, key: Any, layout: Layout) -> Self:
        """Build a cursor from values or strings, converting them to the layout's column types."""
        return cls(
            _parse_value(watermark, layout.type_of(layout.watermark)),
            _parse_value(key, layout.type_of(layout.key)),
        )

    @classmethod
    def from_json(cls, text: str, layout: Layout) -> Self:
        """Deserialize a cursor. Raises on corrupt input, as guessing would reload or skip rows."""
        try:
            fields = json.loads(text)
            return cls.of(fields.get("last_watermark"), fields.get("last_key"), layout)
        except (ArithmeticError, AttributeError, TypeError, ValueError) as error:
            raise CursorDecodeError(
                f"cannot read the cursor {text!r}: {error}"
            ) from error

    def to_json(self) -> str:
        return json.dumps(
            {"last_watermark": self.watermark, "last_key": self.key}, default=str
        )

    def literals(self, layout: Layout) -> tuple[Column, Column]:
        """Return the watermark and key as typed literals, without time zone conversion."""
        return (
            _literal(self.watermark, layout.type_of(layout.watermark)),
            _literal(self.key, layout.type_of(layout.key)),
        )


def _parse_value(value: Any, data_type: DataType) -> Any:
    if type(data_type) not in _PARSERS_BY_TYPE:
        raise ValueError(
            f"a {data_type.simpleString()} column cannot be part of a cursor"
        )
    if isinstance(value, datetime) and isinstance(data_type, TimestampType):
        # Spark returns local time, whose string form is ambiguous during the DST fall-back hour.
        return value.astimezone(UTC)
    return None if value is None else _PARSERS_BY_TYPE[type(data_type)](str(value))


def _literal(value: Any, data_type: DataType) -> Column:
    return F.lit(None if value is None else str(value)).cast(data_type)
