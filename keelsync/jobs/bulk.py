"""Extracts for bulk loaders and backfills, for volumes too large for a scheduled run."""

from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.errors import ConstraintViolation
from keelsync.functions.clock import date_of
from keelsync.functions.pairs import max_cursor_pair, pair_columns
from keelsync.jobs.sync import SyncJob
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.extract import backlog
from keelsync.operators.quality import enforce_constraints
from keelsync.sources.folders import Folder
from keelsync.sources.tables import Notes, SnapshotTable, WatermarkDatedTable


class Extract(SnapshotTable):
    """A date-partitioned backlog snapshot, with `row_count` and `last_pair` in its metadata."""

    def __init__(
        self, folder: Folder, layout: Layout, date_column: str = "updated_date"
    ):
        super().__init__(folder)
        self.layout = layout
        self.date_column = date_column

    def take(self, source_df: DataFrame, cursor: Cursor) -> None:
        """Overwrite the extract. Saving the cursor is left to the downstream loader."""
        backlog_df = backlog(source_df, self.layout, cursor).withColumn(
            self.date_column, date_of(self.layout.watermark)
        )
        rebalanced_df = backlog_df.hint("rebalance", self.date_column)
        self._write(
            self._state(), rebalanced_df, self._summary, partition_by=[self.date_column]
        )

    def _summary(self, written_df: DataFrame) -> Notes:
        row_count, *max_pair = written_df.agg(
            F.count("*"), *pair_columns(max_cursor_pair(self.layout))
        ).first()
        return {
            "row_count": row_count,
            "last_pair": Cursor.of(*max_pair, self.layout).to_json(),
        }


@dataclass
class BackfillProgress:
    """Backfill checkpoint state, with dates and cursors serialized as strings.

    `pending` maps each remaining date to its end cursor, and `finished` maps each completed date
    to the attempt that copied it. `copied_through` is the end cursor of the latest completed date.
    `handed_over` is true once the table has passed validation and that cursor is saved for the job.
    """

    pending: dict[str, str]
    finished: dict[str, int] = field(default_factory=dict)
    copied_through: str = Cursor().to_json()
    attempts: int = 0
    handed_over: bool = False


class Backfill:
    """Copies a job's entire source into its date-partitioned destination in batches of dates.

    Each date's end cursor is fixed up front. A row updated later moves past the final cursor, so
    it is never copied twice, and the incremental sync picks it up when resuming from that cursor.
    Progress is stored in the destination's metadata, so it is committed together with the rows.
    """

    def __init__(self, job: SyncJob):
        if not isinstance(job.destination, WatermarkDatedTable):
            raise ValueError(
                f"job {job.name!r} needs a destination laid out by date to backfill"
            )
        self.job = job
        self.table = job.destination
        saved_progress = self.table.notes().get("backfill")
        self.progress = (
            BackfillProgress(**saved_progress) if saved_progress else self._plan()
        )

    def run(self, max_dates: int | None = None) -> bool:
        """Copy the earliest pending dates. If none remain, validate the table and save the cursor.

        Returns whether the backfill is complete.
        """
        if self.progress.pending or not self.table.exists():
            self._copy(sorted(self.progress.pending)[:max_dates])
        if self.progress.pending:
            return False
        if not self.progress.handed_over:
            self._hand_over()
        return True

    def _hand_over(self) -> None:
        """Commit the final cursor. Any previous cursor belongs to another table and is replaced."""
        self.job.commit(Cursor.from_json(self.progress.copied_through, self.job.layout))
        final_progress = replace(self.progress, handed_over=True)
        self.table.append(self.table.read_dates([]), backfill=asdict(final_progress))
        self.progress = final_progress

    def _copy(self, dates: list[str]) -> None:
        layout, previous = self.job.layout, self.progress
        updated = BackfillProgress(
            pending={
                day: cursor
                for day, cursor in previous.pending.items()
                if day not in dates
            },
            finished=previous.finished | dict.fromkeys(dates, previous.attempts + 1),
            copied_through=(
                previous.pending[dates[-1]] if dates else previous.copied_through
            ),
            attempts=previous.attempts + 1,
        )
        start, end = (
            Cursor.from_json(state.copied_through, layout)
            for state in (previous, updated)
        )
        # As in the sync, late-arriving rows for a completed date are behind the cursor and skipped.
        is_in_batch = F.col(self.table.date_column).cast("string").isin(dates)
        batch_df = self.table.with_date(
            self.job.source.between(layout, start, end)
        ).filter(is_in_batch)
        validate = partial(enforce_constraints, layout=layout)
        self.table.replace_dates(dates, batch_df, validate, backfill=asdict(updated))
        self.progress = updated

    def _plan(self) -> BackfillProgress:
        layout = self.job.layout
        if self.table.exists() and not self.table.read().isEmpty():
            raise ValueError(
                f"a backfill needs an empty destination: {self.table.folder.path}"
            )
        grouped_by_date = project(self.job.source.read(), layout).groupBy(
            date_of(layout.watermark)
        )
        max_pairs = dict(grouped_by_date.agg(max_cursor_pair(layout)).collect())
        if None in max_pairs.values():
            raise ConstraintViolation(
                f"some rows lack a {layout.watermark} or a {layout.key}"
            )
        return BackfillProgress(
            {
                str(day): Cursor.of(*pair, layout).to_json()
                for day, pair in max_pairs.items()
            }
        )
