"""Data quality checks for batches before a write and for full destination tables afterwards."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keelsync.cursor import Cursor
from keelsync.defaults import POLL_INTERVAL
from keelsync.errors import ConstraintViolation, QualityCheckFailed
from keelsync.functions.arithmetic import bit_mask
from keelsync.functions.clock import window_start
from keelsync.functions.pairs import cursor_pair
from keelsync.functions.predicates import any_null, is_after
from keelsync.layout import Layout

PASSED = "passed"
SAMPLE_SIZE = 10


class QualityReport(NamedTuple):
    """The result row of `build_quality_report`."""

    total_rows: int
    duplicate_keys: int = 0
    null_rows: int = 0
    verdict: str = PASSED


class ValidBatch(NamedTuple):
    """A batch that satisfies its layout's constraints, with the cursor position after loading."""

    rows: DataFrame
    row_count: int
    cursor: Cursor


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count as `cnt`. Nulls are grouped as one key."""
    return table.groupBy(key).agg(F.count("*").alias("cnt")).filter(F.col("cnt") > 1)


def find_lowest_duplicate_keys(
    table: DataFrame, key: str, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `limit` duplicate keys in ascending order, with nulls last."""
    return repeated_keys(table, key).orderBy(F.asc_nulls_last(key)).limit(limit)


def count_null_rows(table: DataFrame, layout: Layout) -> DataFrame:
    """Count rows with a null key or watermark, returning a single row with column `cnt`."""
    return table.filter(any_null(layout.checked_columns)).agg(F.count("*").alias("cnt"))


def build_quality_report(table: DataFrame, layout: Layout) -> DataFrame:
    """Build a one-row report of duplicate keys and nulls in one scan of the cursor columns.

    `verdict` names the first failed check; 'duplicate_keys' takes precedence over 'null_rows'.
    """
    key_counts = table.groupBy(layout.key).agg(
        F.count("*").alias("_rows"),
        F.count_if(any_null(layout.checked_columns)).alias("_nulls"),
    )
    return key_counts.agg(
        _sum_or_zero("_rows").alias("total_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_keys"),
        _sum_or_zero("_nulls").alias("null_rows"),
    ).withColumn(
        "verdict",
        F.when(F.col("duplicate_keys") > 0, "duplicate_keys")
        .when(F.col("null_rows") > 0, "null_rows")
        .otherwise(PASSED),
    )


def enforce_quality_gate(table: DataFrame, layout: Layout) -> QualityReport:
    """Return the quality report if all checks pass, or raise `QualityCheckFailed` with it."""
    if isinstance(table.schema[layout.key].dataType, IntegralType):
        total_rows, valid_key_count = _count_rows_and_valid_keys(table, layout)
        if total_rows == valid_key_count:
            return QualityReport(total_rows)

    report = QualityReport(*build_quality_report(table, layout).first())
    if report.duplicate_keys:
        sample = dict(find_lowest_duplicate_keys(table, layout.key).collect())
        raise QualityCheckFailed(
            f"{report.duplicate_keys} values of {layout.key} are repeated; "
            f"the lowest, with their row counts: {sample}",
            report,
        )
    if report.null_rows:
        columns = " or ".join(layout.checked_columns)
        raise QualityCheckFailed(
            f"{report.null_rows} rows have a null {columns}", report
        )
    return report


def count_violations(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return `rule`, `column_name` and `violations` for each constraint, including zero counts.

    'not_null' counts nulls in a required column, and 'primary_key' counts duplicated key values.
    """
    profile = _profile_keys(rows, layout).agg(
        _aggregate_violations(layout).alias("violations")
    )
    return profile.select(F.inline("violations"))


def enforce_constraints(
    rows: DataFrame, layout: Layout, start: Cursor = Cursor()
) -> ValidBatch:
    """Validate a batch, raising `ConstraintViolation` if it violates any constraint.

    The same pass counts the rows and finds the maximum (watermark, key) pair after `start`. If
    there is none, the cursor stays at `start`, so it never moves backwards.
    """
    candidate_cursor = (
        F.when(is_after(start, layout), cursor_pair(layout))
        if layout.watermark
        else F.lit(None)
    )
    row_count, max_cursor, violations = (
        _profile_keys(rows, layout)
        .agg(
            _sum_or_zero("_rows"),
            F.max(candidate_cursor),
            _aggregate_violations(layout),
        )
        .first()
    )
    if errors := [
        f"{count} of {rule} on {name}" for rule, name, count in violations if count
    ]:
        raise ConstraintViolation(
            f"the load is refused for violations: {', '.join(errors)}"
        )
    return ValidBatch(
        rows, row_count, Cursor.of(*max_cursor, layout) if max_cursor else start
    )


def validate_batches(rows: DataFrame, layout: Layout, batch_col: str) -> DataFrame:
    """Validate multiple batches, returning `batch_rows`, `is_refused` and `reason` for each."""
    key_stats = rows.groupBy(batch_col, layout.key).agg(
        F.count("*").alias("_rows"),
        F.bool_or(any_null(layout.required_columns)).alias("_nulls"),
    )
    reason = F.when(F.bool_or("_nulls"), "not_null").when(
        F.max("_rows") > 1, "primary_key"
    )
    return key_stats.groupBy(batch_col).agg(
        F.sum("_rows").alias("batch_rows"),
        reason.isNotNull().alias("is_refused"),
        reason.alias("reason"),
    )


def check_by_load_window(
    table: DataFrame,
    layout: Layout,
    loaded_at_col: str,
    window_duration: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Run quality checks per tumbling window of `loaded_at_col` to trace bad data to its load.

    `repeated_keys` counts keys duplicated within the window, and `reloaded_keys` counts keys that
    also occur in an earlier one. The latter is the window's distinct keys minus those first seen
    in it, which avoids a self-join on the key.
    """
    has_key = F.isnotnull(layout.key)
    key_counts = table.groupBy(
        window_start(loaded_at_col, window_duration).alias("window_start"), layout.key
    ).agg(
        F.count("*").alias("_rows"),
        F.count_if(any_null(layout.checked_columns)).alias("_nulls"),
    )
    window_counts = key_counts.groupBy("window_start").agg(
        F.sum("_rows").alias("loaded_rows"),
        F.count_if(has_key & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.count(layout.key).alias("keys"),
        F.sum("_nulls").alias("null_rows"),
    )
    new_key_counts = (
        table.filter(has_key)
        .groupBy(layout.key)
        .agg(window_start(F.min(loaded_at_col), window_duration).alias("window_start"))
        .groupBy("window_start")
        .agg(F.count("*").alias("new_keys"))
    )
    return window_counts.join(new_key_counts, "window_start", "left").select(
        "window_start",
        "loaded_rows",
        "repeated_keys",
        (F.col("keys") - F.zeroifnull("new_keys")).alias("reloaded_keys"),
        "null_rows",
    )


def _count_rows_and_valid_keys(table: DataFrame, layout: Layout) -> tuple[int, int]:
    """Count all rows and the distinct integer keys with a watermark. They match in a valid table.

    Every run checks the whole destination, so keys are packed into bitmaps of 64 consecutive
    values to keep the shuffle small.
    """
    key = F.col(layout.key).cast("bigint")
    key_bit = F.when(~any_null(layout.checked_columns), bit_mask(key))
    bucket_counts = table.groupBy(F.shiftright(key, 6)).agg(
        F.count("*").alias("_rows"), F.bit_count(F.bit_or(key_bit)).alias("_keys")
    )
    return bucket_counts.agg(_sum_or_zero("_rows"), _sum_or_zero("_keys")).first()


def _profile_keys(rows: DataFrame, layout: Layout) -> DataFrame:
    """Compute each key's row count, null count per required column and latest watermark."""
    return rows.groupBy(layout.key).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(F.isnull(name)).alias(f"_nulls_{name}")
            for name in layout.required_columns
        ),
        *(
            F.max(name).alias(name)
            for name in layout.checked_columns
            if name != layout.key
        ),
    )


def _aggregate_violations(layout: Layout) -> Column:
    """Aggregate `_profile_keys` output into an array of (rule, column_name, violations)."""
    counts = [
        ("not_null", name, _sum_or_zero(f"_nulls_{name}"))
        for name in layout.required_columns
    ]
    counts.append(("primary_key", layout.key, F.count_if(F.col("_rows") > 1)))
    return F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(name).alias("column_name"),
                count.alias("violations"),
            )
            for rule, name, count in counts
        )
    )


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column))
