"""Mergeable sketches for approximate distinct counts and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.functions.clock import date_of

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_TASKS = 256


def build_daily_key_sketches(
    df: DataFrame, key: str, timestamp_col: str, date_col: str
) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of the keys per date, ignoring null keys."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(date_of(timestamp_col).alias(date_col))
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg(key, _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys across all dates in `sketches`, as one row with column `keys`."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("keys"))


def estimate_trailing_distinct_keys(
    sketches: DataFrame, date_col: str, days: int = 7
) -> DataFrame:
    """Estimate distinct keys per date (`day_keys`) and per trailing window (`trailing_keys`).

    Each window spans `days` days, up to and including the date.
    """
    is_current_day = F.col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add(date_col, "days_later").alias(date_col))
        .agg(
            F.max(F.when(is_current_day, F.col("record_count"))).alias("record_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_keys"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_keys"),
        )
        .filter(F.isnotnull("record_count"))
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Find every `value` that occurs in at least a `min_support` fraction of the non-null rows.

    Values below half that frequency are never returned. A frequent-items sketch that tracks m
    values has an error of at most 3.5/m of the row count. Each task builds its own sketch, and
    the sketches are merged in two stages, so no raw values are shuffled.
    """
    max_items_tracked = math.ceil(20 / min_support)
    threshold = 0.75 * min_support
    partial_sketches = (
        df.select(F.col(column).alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    # Combining zero sketches raises an error, so group by a constant to handle empty input.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("rows", F.inline(top_k).alias("value", "estimated_rows"))
        .filter(F.col("estimated_rows") >= threshold * F.col("rows"))
        .drop("rows")
    )
