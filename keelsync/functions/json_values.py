"""Strict JSON object parsing that runs entirely in the JVM.

Spark's JSON functions ignore trailing content, do not distinguish the number 7 from the string "7",
and parse decimals as doubles. Two preprocessing steps work around this:

* Strings are prefixed with a marker, and numbers become strings suffixed with it. A *token* is a
  value that `from_json` then returns: a marked string, other compact JSON, or null.
* The input is wrapped in an array, followed by a sentinel object with an unmarked key. The input
  cannot forge the sentinel, so it is the second element only after exactly one complete value.

Keys are matched exactly, and the last duplicate top-level key wins. Nested values keep all their
members. Input that exceeds Spark's parser limits (a nesting depth of 1,000 or a key length of
50,000 characters) is treated as invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from keelsync.functions.columns import prevent_pushdown

_STRING_MARKER = "s"
_END = "end"
_CORRUPT_RECORD_COLUMN = "corrupt"
# Patterns for the contents of a string and for a number not used as a key. Neither backtracks, so
# they are safe on input of any length.
_STRING = r'[^"\\]*+(?:\\(?:[^u]|u\p{XDigit}{4})[^"\\]*+)*+'
_NUMBER = r"(?<![\d.])(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?!\s*+:)"
_ALL_FIELDS = MapType(StringType(), StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
DATE_ONLY = rf"\A{_DATE}\z"
DATE_AND_TIME = rf"\A{_DATE} {_TIME_OF_DAY}\z"
DATE_OR_TIME = rf"\A{_DATE}([ T]{_TIME_OF_DAY})?\z"
ZONED_TIME = rf"\A{_DATE}[ T]{_TIME_OF_DAY}(Z|[+-]\d{{2}}:\d{{2}})\z"


def with_json_fields(
    df: DataFrame, text: Column | str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of tokens for the given fields; null unless `text` is a single JSON object."""
    fields = [_STRING_MARKER + field for field in field_names] + [_END]
    parsed_df = _with_parsed_object(
        df,
        text,
        StructType([StructField(field, StringType()) for field in fields]),
        output_col,
    )
    tokens = F.struct(
        *(
            F.col(output_col)[_STRING_MARKER + field].alias(field)
            for field in field_names
        )
    )
    return parsed_df.withColumn(output_col, F.when(F.isnotnull(output_col), tokens))


def with_json_types(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add a map of top-level fields to JSON types; null unless `text` is a single JSON object."""
    types_by_marked_key = F.transform_values(
        _deduplicate_keys(output_col), lambda _, token: json_type(token)
    )
    field_types = F.transform_keys(
        types_by_marked_key, lambda field, _: _strip_marker(field)
    )
    return _with_parsed_object(df, text, _ALL_FIELDS, output_col).withColumn(
        output_col, field_types
    )


def explode_json_types(
    df: DataFrame, text: Column | str, field_col: str, type_col: str
) -> DataFrame:
    """Emit a row with each top-level field's name and type where `text` is a single JSON object."""
    members = F.explode(_deduplicate_keys("_members")).alias(field_col, type_col)
    return (
        _with_parsed_object(df, text, _ALL_FIELDS, "_members")
        .select(*df.columns, members)
        .withColumns(
            {
                field_col: _strip_marker(F.col(field_col)),
                type_col: json_type(F.col(type_col)),
            }
        )
    )


def json_type(token: Column) -> Column:
    """Return a token's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def string_value(token: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(token.startswith(_STRING_MARKER), _strip_marker(token))


def number_text(token: Column) -> Column:
    """Return the original text of a JSON number, or null for any other type."""
    return F.when(
        json_type(token) == "number", F.substring_index(token, _STRING_MARKER, 1)
    )


def compact_text(token: Column) -> Column:
    """Return the minified JSON text of a non-string value."""
    marked_pattern = (
        f'("){_STRING_MARKER}({_STRING}")|"([^{_STRING_MARKER}]++){_STRING_MARKER}"'
    )
    return F.coalesce(
        number_text(token), F.regexp_replace(token, marked_pattern, "$1$2$3")
    )


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; return null on invalid input or overflow."""
    return parse_matching(text, r"\A-?[0-9]+\z", data_type)


def parse_matching(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast `text` to `data_type`; return null if it does not match `pattern` or the cast fails."""
    return F.when(text.rlike(pattern), text).try_cast(data_type)


def _with_parsed_object(
    df: DataFrame, text: Column | str, object_schema: DataType, output_col: str
) -> DataFrame:
    marked = F.regexp_replace(
        text, f'"({_STRING})"?|({_NUMBER})', f'"$2{_STRING_MARKER}$1"'
    )
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(f',{{"{_END}":0}}]}}'))
    schema = (
        StructType()
        .add("items", ArrayType(object_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed_df = df.withColumn(
        output_col, prevent_pushdown(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )
    items = F.col(output_col)["items"]
    is_valid = (
        F.col(output_col)[_CORRUPT_RECORD_COLUMN].isNull()
        & F.get(items, 1)[_END].isNotNull()
    )
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(items, 0)))


def _deduplicate_keys(map_col: str) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last token for each key."""
    keys = F.map_keys(map_col)
    tokens = F.map_values(map_col)
    distinct_keys = F.array_distinct(keys)

    def get_last_token(key: Column) -> Column:
        return F.element_at(tokens, -F.array_position(F.reverse(keys), key).cast("int"))

    deduped_map = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_token)
    )
    return F.when(F.size(distinct_keys) < F.size(keys), deduped_map).otherwise(
        F.col(map_col)
    )


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))
