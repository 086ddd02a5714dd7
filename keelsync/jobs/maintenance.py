"""Destination maintenance outside the regular sync: repairs, rollbacks and schema migrations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.errors import DataError
from keelsync.functions.predicates import is_complete
from keelsync.jobs.sync import SyncJob
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.history import find_keys_changed_since, roll_back_changes
from keelsync.operators.merge import DELETED, differs, mirror
from keelsync.operators.quality import SAMPLE_SIZE, enforce_quality_gate
from keelsync.operators.reconcile import (
    RANGE_WIDTH,
    compare_key_range_checksums,
    range_start,
)
from keelsync.session import materialize
from keelsync.sources.tables import AppendTable, KeyedTable


@dataclass(frozen=True)
class Migration:
    """A transformation that upgrades a table to a schema version. Tables start at version 1."""

    version: int
    apply: Callable[[DataFrame], DataFrame]


def repair_table(
    damaged: DataFrame,
    target: KeyedTable,
    layout: Layout,
    quarantine: AppendTable,
    tie_break: Sequence[str] = (),
) -> None:
    """Deduplicate to one complete row per key and publish the result if it passes the quality gate.

    Keeps the row with the greatest watermark, breaking ties by `tie_break` and then the remaining
    columns. `dropped_rows` counts the key's other complete rows. All discarded rows go to
    `quarantine` with a `reason`; identical rows are stored once, with their count in `copies`. To
    repair a table in place, pass its own rows as `damaged`.
    """
    df = damaged.drop("dropped_rows")
    sort_columns = dict.fromkeys([*layout.checked_columns, *tie_break, *df.columns])
    deduplicated = (
        df.filter(is_complete(layout))
        .groupBy(layout.key)
        .agg(
            F.max(F.struct(*sort_columns)).alias("best"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select(
            *(F.col("best")[name].alias(name) for name in df.columns), "dropped_rows"
        )
    )

    def validate_and_quarantine(written: DataFrame) -> None:
        enforce_quality_gate(written, layout)
        rows_to_subtract = written.select(*df.columns, F.lit(-1).alias("copies"))
        quarantine.append(
            df.withColumn("copies", F.lit(1))
            .union(rows_to_subtract)
            .groupBy(*df.columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") > 0)
            .withColumn(
                "reason",
                F.when(is_complete(layout), "superseded").otherwise("incomplete"),
            )
        )

    target.replace(deduplicated, check=validate_and_quarantine)


def mirror_table(table: KeyedTable, snapshot: DataFrame, layout: Layout) -> None:
    """Sync the table with a full source snapshot, soft-deleting rows missing from the snapshot.

    The result is published only if its active row count matches the snapshot's row count. Later
    upserts, such as those of the regular sync, clear the deleted flag on the rows they write.
    """

    def validate_row_counts(written: DataFrame) -> None:
        active_count = written.filter(~F.col(DELETED)).count()
        source_count = snapshot.count()
        if active_count != source_count:
            raise DataError(
                f"{active_count} rows are unmarked, but the source has {source_count}"
            )

    table.replace(mirror(table.read(), snapshot, layout), check=validate_row_counts)


def resync_mismatched_ranges(
    table: KeyedTable, source: DataFrame, layout: Layout, width: int = RANGE_WIDTH
) -> DataFrame:
    """Backfill changes the cursor missed, upserting only the key ranges whose checksums differ.

    Like the regular sync, this never deletes rows. Returns the rows that were written.
    """
    comparison = compare_key_range_checksums(source, table.read(), layout, width)
    mismatched_ranges = materialize(
        comparison.filter(~F.col("rows_match")).select("range_start")
    )
    is_in_range = range_start(layout.key, width) == mismatched_ranges["range_start"]
    candidates = project(source, layout).join(
        mismatched_ranges, is_in_range, "left_semi"
    )
    return table.upsert(candidates, only_if=differs(layout.value_columns))


def roll_back(job: SyncJob, change_log: DataFrame, cursor: Cursor) -> None:
    """Roll back the job's loads since `cursor` using their change log. Requires a `KeyedTable`.

    Only key ranges containing logged rows are rewritten. If any of those rows has changed since,
    `DataError` is raised and nothing is modified. The cursor is rewound before the rows are
    reverted, so a failure in between only causes the next run to reload them.
    """

    def revert_changes(df: DataFrame) -> DataFrame:
        conflicts = find_keys_changed_since(df, change_log, job.layout).orderBy(
            job.layout.key
        )
        if keys := [key for (key,) in conflicts.take(SAMPLE_SIZE)]:
            raise DataError(
                f"rows have changed since this load; the lowest keys are {keys}"
            )
        job.cursors.save(job.name, cursor)
        return roll_back_changes(df, change_log, job.layout)

    job.destination.revise(change_log, revert_changes)


def schema_version(table: KeyedTable) -> int:
    return table.notes().get("schema_version", 1)


def migrate_table(table: KeyedTable, migrations: Sequence[Migration]) -> list[int]:
    """Apply pending migrations and return their versions.

    All migrations run in a single rewrite, and the new schema version is published with the data.
    """
    current_version = schema_version(table)
    pending = sorted(
        (m for m in migrations if m.version > current_version), key=lambda m: m.version
    )
    if pending:
        df = table.read()
        for migration in pending:
            df = migration.apply(df)
        table.replace(df, schema_version=pending[-1].version)
    return [migration.version for migration in pending]
