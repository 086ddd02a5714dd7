"""Incremental sync: load the next batch, validate the destination, then save the cursor.

The cursor is saved last. If a run fails before that, the cursor is unchanged and the next run
reprocesses the same batch, which is safe because upserting by key is idempotent.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType

from keelsync.cursor import Cursor
from keelsync.defaults import BATCH_SIZE
from keelsync.layout import EVENTS, Layout
from keelsync.operators.conform import project
from keelsync.operators.extract import check_batch_size
from keelsync.operators.quality import QualityReport, ValidBatch, enforce_constraints
from keelsync.session import create_local_dataframe
from keelsync.sources.folders import Folder
from keelsync.sources.journal import CursorStore, RunLog
from keelsync.sources.staging import Materializer, StagingArea
from keelsync.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

_SMALL_BATCH_ROWS = 100_000


class Source(Protocol):
    """A table with one current row per key, such as a `FrameSource` or a `DatabaseTable`."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def between(self, layout: Layout, start: Cursor, end: Cursor | None) -> DataFrame:
        """Return the declared columns of rows after `start`, up to and including `end` if given."""

    def extract(
        self,
        layout: Layout,
        cursor: Cursor,
        size: int | None,
        start: Cursor,
        hold: Materializer,
    ) -> DataFrame:
        """Like `between`, but end `size` rows after `cursor` and materialize them with `hold`.

        With a lookback window, `start` precedes `cursor`.
        """


class Destination(Protocol):
    """A table that supports atomic upserts, such as a `KeyedTable` or a `DatabaseTable`."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df` if it does not exist. Returns whether it was created."""

    def upsert(self, changes: DataFrame, update: Sequence[str] | None = None) -> object:
        """Insert new keys and overwrite existing keys' `update` columns (default: all provided)."""

    def check(self, layout: Layout) -> QualityReport:
        """Check for duplicate keys, then null keys or watermarks. Raises on the first failure."""


@dataclass(frozen=True)
class RunReport:
    """The result of a completed run. `batch` is readable until the job stages the next one."""

    batch: DataFrame
    loaded_rows: int
    destination_rows: int
    cursor: Cursor


@dataclass
class SyncJob:
    """Copies new and changed rows from a source to a destination. Deletes are not propagated.

    `state` is the folder for cursors, the run log and staged batches; jobs may share one.
    A `batch_size` of None loads the entire backlog at once. If `lookback` is set, each run also
    rereads that interval before the cursor to pick up late-committed rows. If `quarantine` is set,
    rows with a null watermark are written there instead of being sent to the destination.
    """

    name: str
    source: Source
    destination: Destination
    state: Folder
    layout: Layout = field(default_factory=lambda: EVENTS)
    batch_size: int | None = BATCH_SIZE
    lookback: timedelta | None = None
    quarantine: SnapshotTable | None = None

    def __post_init__(self) -> None:
        check_batch_size(self.batch_size)
        if self.layout.watermark is None:
            raise ValueError(f"job {self.name!r} needs a layout with a watermark")
        is_datetime = isinstance(
            self.layout.type_of(self.layout.watermark), DatetimeType
        )
        if self.lookback is not None and not (
            is_datetime and self.lookback >= timedelta(0)
        ):
            raise ValueError(
                f"job {self.name!r} cannot look back {self.lookback} on its watermark"
            )
        self.cursors = CursorStore(self.state)
        self.run_log = RunLog(self.state)
        self.staging = StagingArea(self.state, self.name)

    def run(self, run_ts: datetime | None = None, try_number: int = 1) -> RunReport:
        """Run the job once. A scheduler may pass its run time and try number for the run log."""
        self.run_log.begin(run_ts, try_number)
        batch = self.load()
        report = self.commit(batch.cursor)
        log.info(
            "%s loaded %d rows through %s",
            self.name,
            batch.row_count,
            batch.cursor.to_json(),
        )
        return RunReport(batch.rows, batch.row_count, report.total_rows, batch.cursor)

    def run_until_caught_up(self) -> Iterator[RunReport]:
        """Run until the cursor stops advancing, yielding a report for every run."""
        while True:
            previous_cursor = self.saved_cursor()
            report = self.run()
            yield report
            if report.cursor == previous_cursor:
                return

    def saved_cursor(self) -> Cursor:
        return self.cursors.load(self.name, self.layout)

    def stage(self) -> ValidBatch:
        """Copy the next batch to the staging area, and reject it if it violates a constraint."""
        cursor = self.saved_cursor()
        start = self._start(cursor)
        staged = self.source.extract(
            self.layout, cursor, self.batch_size, start, self._hold
        )
        is_bounded = self._is_small() and self.lookback is None
        validated = enforce_constraints(
            staged.coalesce(1) if is_bounded else staged, self.layout, cursor
        )
        return validated._replace(rows=staged)

    def load(self) -> ValidBatch:
        """Stage and upsert the next batch. An empty batch writes nothing."""
        with self.run_log.attempt(self.name, "load") as log_entry:
            self.destination.create_if_absent(
                create_local_dataframe(self.state.spark, [], self.layout.schema)
            )
            batch = self.stage()
            if batch.row_count:
                self.destination.upsert(batch.rows)
            log_entry |= self._counts(batch)
        return batch

    def commit(self, cursor: Cursor) -> QualityReport:
        """Validate the entire destination, not just the batch, and save the cursor if it passes."""
        with self.run_log.attempt(self.name, "check"):
            report = self.destination.check(self.layout)
        with self.run_log.attempt(self.name, "save") as log_entry:
            self.cursors.save(self.name, cursor, log_entry["run_ts"])
        return report

    def _hold(self, df: DataFrame) -> DataFrame:
        if self.quarantine is not None:
            is_null_watermark = F.isnull(self.layout.watermark)
            self.quarantine.replace(
                project(self.source.read(), self.layout).filter(is_null_watermark)
            )
            df = df.filter(~is_null_watermark)
        # Rebalance small batches: they may span thousands of input splits, each writing a file.
        return self.staging.replace(df.hint("rebalance") if self._is_small() else df)

    def _is_small(self) -> bool:
        return self.batch_size is not None and self.batch_size <= _SMALL_BATCH_ROWS

    def _counts(self, batch: ValidBatch) -> dict[str, int]:
        """Return the load metrics to record in the run log."""
        return {"loaded_rows": batch.row_count}

    def _start(self, cursor: Cursor) -> Cursor:
        if self.lookback is None or cursor.watermark is None:
            return cursor
        return Cursor(cursor.watermark - self.lookback - cursor.watermark.resolution)
