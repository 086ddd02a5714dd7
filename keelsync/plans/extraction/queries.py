"""Plans that read the source by cursor without modifying any destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.jobs.bulk import Extract
from keelsync.layout import EVENTS
from keelsync.operators import capacity, extract
from keelsync.operators.conform import conform_json, project
from keelsync.plans.workspace import Workspace
from keelsync.session import ensure_min_partitions
from keelsync.sources.dataset import read_table, saved_cursor, table_path
from keelsync.sources.frames import FrameSource


def scan_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full source table as a sync job does, including undeclared columns."""
    return FrameSource.parquet(spark, table_path(data_dir, "src_events")).read()


def project_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the declared columns from the source, failing if any is missing."""
    return project(scan_source_table(spark, data_dir), EVENTS)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw export line into typed event columns and count its invalid values."""
    lines = ensure_min_partitions(read_table(spark, data_dir, "export_lines"))
    return conform_json(lines, EVENTS).select(
        "line_id", "is_object", *EVENTS.columns, "bad_values"
    )


def filter_after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows strictly after the 'watermark_only' job's watermark, skipping all ties."""
    watermark = saved_cursor(spark, data_dir, "watermark_only").watermark
    return extract.backlog(
        read_table(spark, data_dir, "src_events"), EVENTS, Cursor(watermark)
    )


def filter_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main job's full backlog partitioned by date for a bulk load, and read it back."""
    workspace = Workspace(spark, data_dir)
    bulk_extract = Extract(workspace.folder / "extract", EVENTS)
    bulk_extract.take(workspace.table("src_events"), saved_cursor(spark, data_dir))
    return bulk_extract.read()


def initial_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch in cursor order, as loaded by a job with no saved cursor."""
    return extract.extract_batch(
        read_table(spark, data_dir, "src_events"), EVENTS, Cursor()
    )


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch for every job in `sync_cursors`, whichever cursor fields are set."""
    source, cursors = (
        read_table(spark, data_dir, name) for name in ("src_events", "sync_cursors")
    )
    return capacity.get_next_batches(source, EVENTS, cursors)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main job's next batch to staging and return the staged rows."""
    return Workspace(spark, data_dir).staging.replace(
        _extract_main_batch(spark, data_dir)
    )


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the main job's next run will load, including no-op updates."""
    return _extract_main_batch(spark, data_dir).agg(F.count("*").alias("batch_rows"))


def max_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and resulting cursor for each landed batch in the feed."""
    return extract.compute_batch_cursors(
        read_table(spark, data_dir, "event_feed"), EVENTS, "batch_id"
    )


def ordered_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and destination rows, numbered per side in cursor order, to verify a load."""
    source, destination = (
        read_table(spark, data_dir, name).select(
            F.lit(side).alias("side"), *EVENTS.columns
        )
        for side, name in (("source", "src_events"), ("destination", "dst_events"))
    )
    sorted_df = extract.sort_by_cursor(
        source.union(destination), EVENTS, group_by=("side",)
    )
    return sorted_df.select("side", "row_no", *EVENTS.columns)


def _extract_main_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    source = read_table(spark, data_dir, "src_events")
    return extract.extract_batch(source, EVENTS, saved_cursor(spark, data_dir))
