"""Scratch workspace and helpers for plans that write data."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.jobs.sync import Destination, Source, SyncJob
from keelsync.layout import EVENTS
from keelsync.session import scratch_folder
from keelsync.sources.dataset import MAIN_JOB, read_table, saved_cursor
from keelsync.sources.frames import FrameSource
from keelsync.sources.journal import CursorStore
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import KeyedTable

CURSOR_COLUMNS = "cursor_watermark timestamp_ntz, cursor_key bigint"


class Workspace:
    """Access to the standard tables in `data_dir`, plus a new scratch directory for writes."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark, "plan")
        self.state = self.folder / "state"
        self.cursors = CursorStore(self.state)
        self.staging = StagingArea(self.state)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stored_copy(
        self, name: str = "dst_events", key: str = EVENTS.key
    ) -> KeyedTable:
        """Return a keyed table initialized with the rows of a standard table."""
        table = KeyedTable(self.folder / name, key)
        table.create_if_absent(self.table(name))
        return table

    def adopt_main_cursor(self, job_name: str = MAIN_JOB) -> None:
        """Initialize a workspace job's cursor from the main job's saved cursor in `data_dir`."""
        self.cursors.save(job_name, saved_cursor(self.spark, self.data_dir))

    def job(
        self,
        destination: Destination,
        name: str = MAIN_JOB,
        source: Source | None = None,
        **settings: Any,
    ) -> SyncJob:
        """Create a sync job with its state in this workspace, reading `src_events` by default."""
        source = source or FrameSource(lambda: self.table("src_events"))
        return SyncJob(name, source, destination, self.state, **settings)

    def main_job(
        self, destination: Destination, name: str = MAIN_JOB, **settings: Any
    ) -> SyncJob:
        """Create a sync job that resumes from the main job's cursor."""
        self.adopt_main_cursor(name)
        return self.job(destination, name, **settings)


def with_cursor(df: DataFrame, cursor: Cursor) -> DataFrame:
    """Add the cursor's watermark and key as literal columns."""
    watermark, key = cursor.literals(EVENTS)
    return df.withColumns({"cursor_watermark": watermark, "cursor_key": key})


def with_label(df: DataFrame, labels_df: DataFrame, default: str | bool) -> DataFrame:
    """Left join labels on the event key, filling missing labels with `default`.

    `labels_df` must have one row per event and two columns: the key, then the label.
    """
    _, label_column = labels_df.columns
    joined_df = df.join(labels_df, EVENTS.key, "left")
    return joined_df.withColumn(label_column, F.coalesce(label_column, F.lit(default)))
