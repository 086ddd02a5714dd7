"""Table layout definitions: schema, key column and watermark column."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Type names supported in column declarations, in addition to decimal(precision, scale).
TYPE_NAMES = {
    "bigint": LongType(),
    "timestamp": TimestampNTZType(),
    "text": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamptz": TimestampType(),
}
_DECIMAL = re.compile(r"(?:decimal|numeric)\((\d+), *(\d+)\)")


def declared_type(type_name: str) -> DataType:
    """Return the Spark type for a case-insensitive type name."""
    name = type_name.lower()
    if name in TYPE_NAMES:
        return TYPE_NAMES[name]
    if decimal_match := _DECIMAL.fullmatch(name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    raise ValueError(
        f"unknown type {type_name!r}; use {', '.join(TYPE_NAMES)} or decimal(p, s)"
    )


@dataclass(frozen=True)
class Layout:
    """The columns that a job copies. Non-nullable fields are required in every load.

    The watermark column increases whenever a row changes. It is optional for tables that are only
    upserted by key and never extracted by cursor.
    """

    schema: StructType
    key: str
    watermark: str | None = None

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column is declared twice in {self.columns}")
        for name in self.checked_columns:
            if name not in self.columns:
                raise ValueError(
                    f"{name!r} is not among the declared columns {self.columns}"
                )

    @classmethod
    def declare(
        cls,
        columns: Sequence[tuple[str, str]],
        key: str,
        watermark: str | None = None,
        optional: Collection[str] = (),
    ) -> Self:
        """Build a layout from (name, type name) pairs. Only `optional` columns are nullable."""
        fields = [
            StructField(name, declared_type(type_name), nullable=name in optional)
            for name, type_name in columns
        ]
        return cls(StructType(fields), key, watermark)

    @classmethod
    def like(cls, schema: StructType, key: str, watermark: str | None = None) -> Self:
        """Build a layout from an existing schema, requiring only the key and the watermark."""
        fields = [
            StructField(
                field.name, field.dataType, nullable=field.name not in (key, watermark)
            )
            for field in schema
        ]
        return cls(StructType(fields), key, watermark)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """All columns except the key."""
        return [name for name in self.columns if name != self.key]

    @property
    def content_columns(self) -> list[str]:
        """All columns except the key and the watermark."""
        return [name for name in self.columns if name not in self.checked_columns]

    @property
    def checked_columns(self) -> list[str]:
        """The key and watermark columns, which must be non-null in every stored row."""
        return (
            [self.key]
            if self.watermark in (None, self.key)
            else [self.key, self.watermark]
        )

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.schema
            if not field.nullable or field.name in self.checked_columns
        ]

    def type_of(self, name: str) -> DataType:
        return self.schema[name].dataType


# Column definitions for the two standard tables, events and clients.
EVENT_COLUMNS = [
    ("event_id", "bigint"),
    ("event_ts", "timestamp"),
    ("payload", "text"),
    ("updated_ts", "timestamp"),
]
CLIENT_COLUMNS = [
    ("client_id", "bigint"),
    ("client_score", "decimal(10, 2)"),
    ("time_zone", "text"),
]

EVENTS = Layout.declare(EVENT_COLUMNS, key="event_id", watermark="updated_ts")
CLIENTS = Layout.declare(CLIENT_COLUMNS, key="client_id")
