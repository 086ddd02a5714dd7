"""Restore lost or corrupted cursors from the commit history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.operators.cursor_audit import COMMIT_ORDER, with_rejection_reason
from keelsync.operators.joins import adaptive_lookup_join
from keelsync.session import materialize
from keelsync.sources.journal import CursorStore
from keelsync.sources.tables import SnapshotTable


def restore_cursors(
    commits: DataFrame,
    attempts: DataFrame,
    store: CursorStore,
    skipped_table: SnapshotTable,
) -> DataFrame:
    """Initialize each job in a new `store` at its last valid commit, or at the beginning if none.

    `skipped_table` is overwritten with the later commits, each with its `reason`. Cursors that jobs
    have already saved in `store` are preserved, so restoring again is safe. Returns each job's
    starting cursor, its `skipped_commits`, and the `action`: 'kept', 'restored' or 'reset'.
    """
    audited = materialize(with_rejection_reason(commits, attempts))
    commit = F.struct(*COMMIT_ORDER, "last_watermark", "last_key")
    valid_commit = F.col("trusted")
    last_valid_commit = F.max(F.when(F.isnull("reason"), commit)).alias("trusted")
    restore_points = materialize(audited.groupBy("job_name").agg(last_valid_commit))

    joined = adaptive_lookup_join(
        audited, restore_points, ["job_name"], spread_by="commit_id"
    )
    skipped = skipped_table.replace(
        joined.filter(valid_commit.isNull() | (commit > valid_commit)).drop("trusted")
    )
    start_cursors = store.starts.replace(
        restore_points.select("job_name", "trusted.*").drop("saved_ts")
    )

    action = F.when(F.isnull("commit_id"), "reset").when(F.isnull("count"), "kept")
    return start_cursors.join(
        skipped.groupBy("job_name").count(), "job_name", "left"
    ).select(
        *start_cursors.columns,
        F.zeroifnull("count").alias("skipped_commits"),
        action.otherwise("restored").alias("action"),
    )
