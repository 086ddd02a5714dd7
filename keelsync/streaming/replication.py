"""Streaming jobs that replicate rows into tables. Each checkpoints to its own `state` folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelsync.errors import ConstraintViolation
from keelsync.functions.clock import date_of
from keelsync.functions.hashing import row_digest
from keelsync.functions.predicates import any_null, is_after, is_true
from keelsync.jobs.loads import upsert_if_newer, validate_export_lines
from keelsync.jobs.sync import Destination, SyncJob
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.merge import get_latest_per_key
from keelsync.operators.quality import ValidBatch, enforce_constraints
from keelsync.session import create_local_dataframe
from keelsync.sources.folders import Folder
from keelsync.sources.frames import FrameSource
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import AppendTable, DatedTable, KeyedTable, days_in
from keelsync.streaming.runner import StreamJob


class _MicroBatchSync(SyncJob):
    """A sync job for micro-batches, which may contain multiple versions of a key."""

    def stage(self) -> ValidBatch:
        try:
            return super().stage()
        except ConstraintViolation:
            # Deduplication shuffles full rows, so it only runs after validation has failed.
            layout = self.layout
            order_by = [layout.watermark, *layout.content_columns]
            latest_df = get_latest_per_key(self.staging.read(), [layout.key], order_by)
            return enforce_constraints(
                self.staging.replace(latest_df), layout, self.saved_cursor()
            )

    def _counts(self, batch: ValidBatch) -> dict[str, int]:
        skipped_df = self.source.read().filter(
            ~is_true(is_after(self.saved_cursor(), self.layout))
        )
        return super()._counts(batch) | {"skipped_rows": skipped_df.count()}


def follow_source(
    name: str,
    stream: DataFrame,
    destination: Destination,
    layout: Layout,
    state: Folder,
) -> StreamJob:
    """Run the incremental sync, including its data quality checks, on each micro-batch.

    Files must arrive in cursor order, as with `Landing.land_in_order`; micro-batch boundaries may
    then fall anywhere. Rows at or before the cursor are skipped and counted in the run log. Only
    the latest version of each key is loaded. There is no batch size limit, because a processed
    micro-batch's files are not redelivered.
    """
    job = _MicroBatchSync(
        name, FrameSource.of(stream), destination, state, layout, batch_size=None
    )

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        job.source = FrameSource.of(batch_df)
        job.run()

    return StreamJob(stream, process_batch, (state / "checkpoints").for_job(name))


def follow_feed(
    stream: DataFrame,
    table: KeyedTable,
    layout: Layout,
    order_by: Sequence[str],
    quarantine: AppendTable,
    state: Folder,
) -> StreamJob:
    """Upsert the latest record per key by `order_by`, tolerating late and duplicate records.

    The `order_by` values are stored in the table, so the stream is stateless and drops no late data.
    """
    schema = stream.select(*dict.fromkeys([*layout.columns, *order_by])).schema
    table.create_if_absent(create_local_dataframe(state.spark, [], schema))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        upsert_if_newer(batch_df, table, layout, order_by, quarantine, batch_id)

    return StreamJob(stream, process_batch, state / "checkpoint")


def validate_exports(
    lines: DataFrame,
    table: AppendTable,
    layout: Layout,
    quarantine: AppendTable,
    state: Folder,
) -> StreamJob:
    """Write each export line exactly once: parsed to `table`, or to `quarantine` with a reason."""
    staging = StagingArea(state)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_df, rejected_df = validate_export_lines(batch_df, layout, staging)
        table.append(valid_df, batch_id)
        quarantine.append(rejected_df, batch_id)

    return StreamJob(lines, process_batch, state / "checkpoint")


def drop_redeliveries(
    stream: DataFrame, table: DatedTable, layout: Layout, state: Folder
) -> StreamJob:
    """Append deduplicated changes with their `change_digest`, partitioned by watermark date.

    Duplicates can arrive at any time, so a state store could never evict entries, and would shuffle
    all duplicates of a change to one task. Instead, duplicates are combined map-side and anti-joined
    against the table's digests, reading only the date partitions present in the micro-batch.
    """
    staging = StagingArea(state)
    date_column = table.date_column
    derived_columns = {
        "change_digest": row_digest(layout.columns),
        date_column: date_of(layout.watermark),
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = project(batch_df, layout).filter(~any_null(layout.checked_columns))
        changes_df = valid_df.distinct().withColumns(derived_columns)
        if table.exists():
            changes_df = staging.replace(changes_df)
            stored_df = table.read_dates(days_in(changes_df.select(date_column)))
            changes_df = changes_df.join(
                stored_df, "change_digest", "left_anti"
            ).select(*changes_df.columns)
        table.append(changes_df, batch_id)

    return StreamJob(stream, process_batch, state / "checkpoint")
