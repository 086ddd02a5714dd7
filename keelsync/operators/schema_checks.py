"""Schema validation for JSON export lines and schema drift profiling for JSON payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructField

from keelsync.functions.json_values import explode_json_types, with_json_types
from keelsync.layout import Layout


def count_schema_violations_per_file(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count invalid lines by file, field and violation type. Valid files produce no rows.

    A declared field can be 'absent', 'null' or 'wrong_kind' (a type mismatch), and any other field
    is 'undeclared'. A line that is not a single JSON object is reported only as 'not_object'.
    """
    json_types = F.col("_kinds")

    def build_violation(name: Column, violation_type: Column) -> Column:
        return F.struct(name.alias("field_name"), violation_type.alias("problem"))

    def check_declared_field(field: StructField) -> Column:
        json_type = json_types[field.name]
        violation_type = (
            F.when(json_type.isNull(), "absent")
            .when(json_type == "null", "null")
            .when(json_type != _json_kind(field.dataType), "wrong_kind")
        )
        return build_violation(F.lit(field.name), violation_type)

    undeclared_fields = F.array_except(F.map_keys(json_types), F.lit(layout.columns))
    violations = F.when(
        json_types.isNull(), F.array(build_violation(F.lit(""), F.lit("not_object")))
    ).otherwise(
        F.concat(
            F.array(*map(check_declared_field, layout.schema)),
            F.transform(
                undeclared_fields,
                lambda name: build_violation(name, F.lit("undeclared")),
            ),
        )
    )
    return (
        with_json_types(lines, "line_text", "_kinds")
        .select("file_name", "line_id", F.inline(violations))
        .filter(F.isnotnull("problem"))
        .groupBy("file_name", "field_name", "problem")
        .agg(F.count("*").alias("bad_lines"), F.min("line_id").alias("first_line_id"))
    )


def profile_schema_drift(df: DataFrame, json_col: str, seen_at: str) -> DataFrame:
    """Return the count and first and last seen times per top-level field and type in `json_col`.

    `is_mixed` flags fields that occur with more than one JSON type, excluding 'null'.
    """
    # After aggregation, each window partition has at most six rows, one per JSON type.
    non_null_type_count = F.count_if(F.col("value_kind") != "null").over(
        Window.partitionBy("field_name")
    )
    return (
        explode_json_types(df, json_col, "field_name", "value_kind")
        .groupBy("field_name", "value_kind")
        .agg(
            F.count("*").alias("event_count"),
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
        )
        .withColumn("is_mixed", non_null_type_count > 1)
    )


def _json_kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "boolean" if isinstance(data_type, BooleanType) else "string"
