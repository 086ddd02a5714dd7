"""Conform typed rows and raw JSON records to a layout's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from keelsync.functions import json_values as js
from keelsync.functions.predicates import any_of
from keelsync.layout import Layout

ACCEPTED = "accepted"

_TOKENS = "_tokens"
_TIME_PATTERNS = {
    TimestampNTZType(): js.DATE_OR_TIME,
    TimestampType(): js.ZONED_TIME,
    DateType(): js.DATE_ONLY,
}


def project(df: DataFrame, layout: Layout) -> DataFrame:
    """Select and cast the declared columns in schema order. Raise ValueError if any is missing."""
    source_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in layout.columns if name.lower() not in source_columns
    ]:
        raise ValueError(
            f"the table lacks the declared columns {missing}; it has {df.columns}"
        )
    return conform(df, layout)


def conform(df: DataFrame, layout: Layout) -> DataFrame:
    """Like `project`, but fill missing columns with null. Booleans cast to other types as 1 or 0.

    Column names are matched case-insensitively, since case folding differs between databases.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        value = F.col(f"`{source_field.name}`") if source_field else F.lit(None)
        if (
            source_field
            and source_field.dataType == BooleanType() != target_field.dataType
        ):
            value = value.cast("int")
        return value.cast(target_field.dataType).alias(target_field.name)

    return df.select(*map(conform_column, layout.schema))


def conform_json(
    lines: DataFrame, layout: Layout, json_column: str = "line_text"
) -> DataFrame:
    """Parse the JSON object in `json_column` into the declared columns and add validation results.

    Missing and null fields become null, and undeclared fields are dropped. `is_object` is true if
    the text is a single valid JSON object. `bad_values` counts values that cannot be parsed as
    their declared type; these also become null. `verdict` is the first of 'not_object',
    'missing_value', 'bad_key', 'bad_time' and 'bad_value' that applies, or `ACCEPTED`.
    """
    tokens = F.col(_TOKENS)
    parsed = js.with_json_fields(
        lines, json_column, layout.columns, _TOKENS
    ).withColumns(
        {
            field.name: _parse_json_value(tokens[field.name], field.dataType)
            for field in layout.schema
        }
    )
    is_invalid = {
        name: tokens[name].isNotNull() & F.isnull(name) for name in layout.columns
    }
    time_columns = [
        field.name for field in layout.schema if field.dataType in _TIME_PATTERNS
    ]
    verdict = (
        F.when(tokens.isNull(), "not_object")
        .when(
            any_of(tokens[name].isNull() for name in layout.required_columns),
            "missing_value",
        )
        .when(is_invalid[layout.key], "bad_key")
        .when(any_of(is_invalid[name] for name in time_columns), "bad_time")
        .when(any_of(is_invalid.values()), "bad_value")
        .otherwise(ACCEPTED)
    )
    return parsed.withColumns(
        {
            "is_object": tokens.isNotNull(),
            "bad_values": sum(flag.cast("int") for flag in is_invalid.values()),
            "verdict": verdict,
        }
    ).drop(_TOKENS)


def _parse_json_value(token: Column, data_type: DataType) -> Column:
    string_value = js.string_value(token)
    if data_type in _TIME_PATTERNS:
        return js.parse_matching(string_value, _TIME_PATTERNS[data_type], data_type)
    if isinstance(data_type, StringType):
        boolean_text = F.when(token == "true", "1").when(token == "false", "0")
        return F.coalesce(string_value, boolean_text, js.compact_text(token))
    if isinstance(data_type, BooleanType):
        return F.when(js.json_type(token) == "boolean", token == "true")
    numeric_text = F.coalesce(string_value, js.number_text(token))
    if isinstance(data_type, IntegralType):
        return js.parse_integer(numeric_text, data_type)
    if isinstance(data_type, FractionalType):
        return js.parse_matching(
            numeric_text, r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z", data_type
        )
    raise ValueError(f"a {data_type.simpleString()} column cannot be read from JSON")
