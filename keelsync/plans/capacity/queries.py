"""Plans for choosing batch sizes, schedules, lookback windows and backfill ranges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.functions.clock import format_timestamp
from keelsync.layout import EVENTS
from keelsync.models.store import ModelStore
from keelsync.models.volume import forecast_week
from keelsync.operators import capacity, feed_audit, sketches
from keelsync.operators.stacking import union_with_label
from keelsync.session import scratch_folder
from keelsync.sources.dataset import read_table
from keelsync.sources.tables import SnapshotTable

# Grouping keys used by merges, joins and batching, as (table, column).
_SKEW_PRONE_COLUMNS = [
    ("event_feed", "event_id"),
    ("src_events", "client_id"),
    ("src_events", "updated_ts"),
]


def freshness_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each job's cursor lags the source, in rows, runs and seconds."""
    source, cursors = (
        read_table(spark, data_dir, name) for name in ("src_events", "sync_cursors")
    )
    return capacity.compute_freshness(source, EVENTS, cursors)


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full load's batches and count rows a watermark-only cursor would skip after each."""
    return capacity.plan_batches(read_table(spark, data_dir, "src_events"), EVENTS)


def schedule_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog at each poll of the default schedule until all changes are loaded."""
    return capacity.compute_backlog_per_poll(
        read_table(spark, data_dir, "src_events"), EVENTS
    )


def approx_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the source into 16 cursor ranges of roughly equal size for a parallel backfill."""
    return capacity.compute_balanced_ranges(
        read_table(spark, data_dir, "src_events"), EVENTS
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving feed records that are behind the cursor and would be silently skipped."""
    return feed_audit.find_late_arrivals(
        read_table(spark, data_dir, "event_feed"), EVENTS
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of skipped changes recovered by lookbacks from an hour to a week."""
    return feed_audit.compute_lookback_coverage(late_arrival_audit(spark, data_dir))


def versions_missed_by_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row versions per date that are overwritten between polls and never loaded."""
    return feed_audit.missed_versions(read_table(spark, data_dir, "event_feed"), EVENTS)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 arrival lag for sizing the lookback window."""
    return feed_audit.compute_lag_percentiles(
        read_table(spark, data_dir, "event_feed"), EVENTS
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed events per day and trailing week from stored daily sketches."""
    feed = read_table(spark, data_dir, "event_feed")
    daily_sketches = SnapshotTable(scratch_folder(spark, "sketches")).replace(
        sketches.build_daily_key_sketches(feed, EVENTS.key, "landed_ts", "landed_date")
    )
    estimates = sketches.estimate_trailing_distinct_keys(
        daily_sketches, "landed_date", days=7
    )
    return estimates.withColumnRenamed("trailing_keys", "week_keys")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and watermarks that cover about 1% or more of the rows and cause data skew."""
    reports = {}
    for table, column in _SKEW_PRONE_COLUMNS:
        formatted_value = (
            format_timestamp("value")
            if column == EVENTS.watermark
            else F.col("value").cast("string")
        )
        heavy_hitters = sketches.find_heavy_hitters(
            read_table(spark, data_dir, table), column
        )
        reports[f"{table}.{column}"] = heavy_hitters.select(
            formatted_value.alias("hot_value"), "estimated_rows"
        )
    return union_with_label(reports, "column_name")


def forecast_change_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 23)
) -> DataFrame:
    """Return actual and forecast hourly feed volume for the week starting at `cutoff`."""
    store = ModelStore(scratch_folder(spark, "volume"))
    return forecast_week(
        read_table(spark, data_dir, "event_feed"), "landed_ts", cutoff, store
    )
