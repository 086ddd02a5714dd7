"""Polling metrics for a change feed: late arrivals, missed versions, lag and volume.

A feed has the declared columns, a `delivery_id` shared by duplicates of a record, and `landed_ts`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelsync.defaults import POLL_INTERVAL
from keelsync.functions.clock import date_of, seconds_between, window_start
from keelsync.functions.pairs import cursor_pair
from keelsync.functions.predicates import any_null, is_complete, is_true
from keelsync.layout import Layout
from keelsync.operators.joins import adaptive_lookup_join
from keelsync.operators.ordering import SlicedOrder, max_before
from keelsync.session import materialize


def arrival_lag(layout: Layout) -> Column:
    """Return the seconds between a change and its arrival. Clock skew can make this negative."""
    return seconds_between(layout.watermark, "landed_ts")


def find_late_arrivals(
    feed_df: DataFrame, layout: Layout, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return records that polling skips because they landed at or behind an earlier poll's cursor.

    `is_harmless` is true if the same or a later version of the key landed in an earlier window.
    """
    key, watermark = layout.key, layout.watermark
    records_df = feed_df.filter(~any_null(layout.checked_columns)).select(
        "delivery_id",
        key,
        watermark,
        window_start("landed_ts", interval).alias("window_start"),
    )
    # This unpartitioned window is safe at any feed volume: it has at most one row per poll.
    poll_window = Window.orderBy("window_start")
    polls_df = materialize(
        records_df.groupBy("window_start")
        .agg(F.max(cursor_pair(layout)).alias("last"))
        .select(
            "window_start",
            F.row_number().over(poll_window).alias("poll_no"),
            F.max("last")
            .over(poll_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("cursor"),
        )
    )

    # Within a window, a key's records are ordered oldest first, and watermark ties rank the earlier
    # window higher. A preceding record can therefore rank higher only if its window is earlier.
    rank = F.struct(F.col(watermark), (-F.col("poll_no")).alias("earliness"))
    polled_df = adaptive_lookup_join(
        records_df.distinct(), polls_df, ["window_start"], spread_by="delivery_id"
    )
    order = SlicedOrder(records_df, ["window_start", watermark, "delivery_id"], [key])
    ranked_df = order.measure(polled_df, best_before=max_before(rank))
    return ranked_df.filter(cursor_pair(layout) <= F.col("cursor")).select(
        "delivery_id",
        key,
        "window_start",
        seconds_between(watermark, "cursor.watermark").alias("behind_seconds"),
        is_true(F.col("best_before") > rank).alias("is_harmless"),
    )


def compute_lookback_coverage(
    late_df: DataFrame, hours: Sequence[int] = (1, 3, 6, 12, 24, 72, 168)
) -> DataFrame:
    """Count the harmful records from `find_late_arrivals` that each lookback would recover."""
    behind_seconds = F.col("behind_seconds")
    coverage_structs = (
        F.struct(
            F.lit(lookback_hours).alias("lookback_hours"),
            F.count("*").alias("harmful_records"),
            F.count_if(behind_seconds <= lookback_hours * 3_600).alias(
                "recovered_records"
            ),
        )
        for lookback_hours in hours
    )
    return (
        late_df.filter(~F.col("is_harmless"))
        .agg(F.array(*coverage_structs).alias("gains"))
        .select(F.inline("gains"))
        .withColumn(
            "recovered_share", F.try_divide("recovered_records", "harmful_records")
        )
    )


def missed_versions(
    feed_df: DataFrame, layout: Layout, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Count the versions per date that are overwritten before the next poll can read them."""
    key, watermark = layout.key, layout.watermark
    per_key_df = (
        feed_df.filter(~any_null(layout.checked_columns))
        .groupBy(key, window_start(watermark, interval).alias("window_start"))
        .agg(F.count_distinct(watermark).alias("versions"))
        .groupBy(key, date_of("window_start").alias("updated_date"))
        .agg(
            F.sum("versions").alias("versions"),
            F.sum(F.col("versions") - 1).alias("missed"),
        )
    )
    return per_key_df.groupBy("updated_date").agg(
        F.sum("versions").alias("version_count"),
        F.sum("missed").alias("missed_versions"),
        F.count_if(F.col("missed") > 0).alias("affected_events"),
    )


def compute_window_metrics(
    feed_df: DataFrame, layout: Layout, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Compute volume, incomplete records and lag per tumbling arrival window (batch or streaming).

    A record is slow if it took longer than one poll interval to land.
    """
    lag = arrival_lag(layout)
    return feed_df.groupBy(
        window_start("landed_ts", interval).alias("window_start")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(~is_complete(layout)).alias("incomplete_records"),
        F.count_if(lag > interval.total_seconds()).alias("slow_records"),
        F.max(lag).alias("max_lag_seconds"),
        F.max(layout.watermark).alias("max_watermark"),
    )


def compute_lag_percentiles(
    feed_df: DataFrame,
    layout: Layout,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate percentiles of arrival lag per date.

    Each result is an observed lag value, with a relative rank error of about 1/accuracy.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        feed_df.filter(F.isnotnull(layout.watermark))
        .groupBy(date_of("landed_ts").alias("landed_date"))
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("record_count"),
            F.percentile_approx(arrival_lag(layout), quantiles, accuracy).alias(
                "lag_seconds"
            ),
        )
        .select(
            "landed_date", "record_count", F.inline(F.arrays_zip("pct", "lag_seconds"))
        )
        .select("landed_date", "pct", "record_count", "lag_seconds")
    )
