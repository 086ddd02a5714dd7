"""Plans that reconcile `dst_events` against `src_events`."""

from pyspark.sql import DataFrame, SparkSession

from keelsync.layout import EVENTS
from keelsync.operators import key_summary, reconcile
from keelsync.session import scratch_folder
from keelsync.sources.dataset import read_table, saved_cursor
from keelsync.sources.tables import SnapshotTable


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per event date and report differences not explained by the backlog."""
    cursor = saved_cursor(spark, data_dir)
    return reconcile.daily_counts(
        *_read_source_and_destination(spark, data_dir), EVENTS, cursor, "event_ts"
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched events and report whether the main job will resolve each mismatch."""
    cursor = saved_cursor(spark, data_dir)
    diff_df = reconcile.diff_rows(
        *_read_source_and_destination(spark, data_dir), EVENTS, cursor
    )
    return diff_df.drop("event_ts_differs")


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums per range of 128 keys so only mismatched ranges need resyncing."""
    return reconcile.compare_key_range_checksums(
        *_read_source_and_destination(spark, data_dir), EVENTS
    )


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the destination's key sequence and count the source rows in each gap."""
    return reconcile.find_key_gaps(
        *_read_source_and_destination(spark, data_dir), EVENTS.key
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fractions of missing, changed and equal source rows from a stored 5% sample."""
    statuses_df = reconcile.classify_sampled_keys(
        *_read_source_and_destination(spark, data_dir), EVENTS
    )
    sample_table = SnapshotTable(scratch_folder(spark, "sample"))
    return reconcile.compute_status_distribution(sample_table.replace(statuses_df))


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows missing from the destination using a stored Bloom filter of its keys.

    Bloom filter false positives can leave a few missing rows undetected.
    """
    source_df, destination_df = _read_source_and_destination(spark, data_dir)
    block_count = key_summary.compute_block_count(destination_df.count())
    bloom_table = SnapshotTable(scratch_folder(spark, "keys"))
    bloom_table.replace(
        key_summary.build_bloom_filter(destination_df, EVENTS.key, block_count),
        blocks=block_count,
    )
    source_keys_df = source_df.select(*EVENTS.checked_columns)
    return key_summary.filter_definitely_absent(
        source_keys_df, EVENTS.key, bloom_table.read(), block_count
    )


def _read_source_and_destination(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "src_events"), read_table(
        spark, data_dir, "dst_events"
    )
