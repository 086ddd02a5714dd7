"""Streaming monitors for loads and jobs. Out-of-order and late records are never dropped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.defaults import POLL_INTERVAL
from keelsync.functions.clock import date_of
from keelsync.functions.tries import RUN_KEY, has_outcome, succeeded
from keelsync.layout import Layout
from keelsync.operators.cursor_audit import find_uncommitted_loads
from keelsync.operators.feed_audit import compute_window_metrics
from keelsync.operators.joins import salted_lookup_join
from keelsync.session import create_local_dataframe
from keelsync.sources.folders import Folder
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import DatedTable, KeyedTable, SnapshotTable, days_in
from keelsync.streaming.runner import StreamJob


def track_feed(
    feed: DataFrame, table: KeyedTable, layout: Layout, state: Folder
) -> StreamJob:
    """Upsert the output of `compute_window_metrics` into a table keyed by `window_start`.

    Streaming state is one small row per time window. Updated windows are upserted as totals rather
    than increments, so a replayed micro-batch does not double count. Spark opens one state store
    per shuffle partition, so prefer reading `feed` with few of them (see `session_with`).
    """
    metrics_df = compute_window_metrics(feed, layout)
    table.create_if_absent(create_local_dataframe(state.spark, [], metrics_df.schema))
    staging = StagingArea(state)

    def process_batch(updated_windows_df: DataFrame, _batch_id: str) -> None:
        table.upsert(staging.replace(updated_windows_df))

    return StreamJob(
        metrics_df, process_batch, state / "checkpoint", output_mode="update"
    )


def track_health(
    tries: DataFrame, health: SnapshotTable, state: Folder, alarm_threshold: int = 3
) -> StreamJob:
    """Track each job's latest attempt, latest commit, failures since that commit, and alarm flag.

    A late commit clears only the failures that precede it, so failures since the last known commit
    are tracked individually. They are stored as table rows because the count per job is unbounded.
    """
    open_failures = SnapshotTable(state / "open_failures")
    started_ts = F.col("started_ts")
    last_commit_ts = F.col("last_commit_ts")

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        attempts_df = batch_df.select(
            "job_name",
            started_ts.alias("last_try_ts"),
            F.when(succeeded("save"), started_ts).alias("last_commit_ts"),
        )
        latest_df = (
            _union_with_stored(attempts_df, health)
            .groupBy("job_name")
            .agg(
                *(F.max(name).alias(name) for name in ("last_try_ts", "last_commit_ts"))
            )
        )
        failed_df = batch_df.filter(has_outcome("failed")).select(
            "job_name", "attempt_id", "started_ts"
        )
        all_failures_df = _union_with_stored(failed_df, open_failures).distinct()
        unresolved_df = open_failures.replace(
            salted_lookup_join(
                all_failures_df, latest_df, ["job_name"], spread_by="attempt_id"
            )
            .filter(last_commit_ts.isNull() | (started_ts > last_commit_ts))
            .select(*failed_df.columns)
        )
        failure_count = F.zeroifnull("count")
        health.replace(
            latest_df.join(
                unresolved_df.groupBy("job_name").count(), "job_name", "left"
            ).select(
                *latest_df.columns,
                failure_count.alias("failures_since"),
                (failure_count >= alarm_threshold).alias("is_alarmed"),
            )
        )

    return StreamJob(tries, process_batch, state / "checkpoint")


class CommitMonitor:
    """Joins a stream of task attempts to a stream of commits and alerts on uncommitted loads.

    Alerts are written once and never retracted, so one is raised only when the missing commit can
    no longer arrive: when the latest commit is `lateness` past the load's deadline, or on `close`.
    A watermarked stream-stream join could handle the first case, but would drop late rows and
    never emit results for the final loads.

    Commits, pending loads and alerts are partitioned by date. New loads are joined only to commits
    for their dates, and pending loads only to new commits, so no micro-batch scans all history.
    """

    def __init__(
        self,
        tries: DataFrame,
        commits: DataFrame,
        alerts: DatedTable,
        state: Folder,
        within: timedelta = POLL_INTERVAL,
        lateness: timedelta | None = None,
    ):
        self.alerts = alerts
        self.within = within
        self.lateness = lateness
        self._day = alerts.date_column
        self._waiting = DatedTable(state / "waiting_loads", self._day)
        self._commits = DatedTable(state / "commits", self._day)
        self._loads = tries.filter(succeeded("load") & F.isnotnull("ended_ts")).select(
            "attempt_id",
            *RUN_KEY,
            "ended_ts",
            "loaded_rows",
            date_of("ended_ts").alias(self._day),
        )
        self._saves = commits.filter(F.isnotnull("run_ts")).select(
            *RUN_KEY, "saved_ts", date_of("saved_ts").alias(self._day)
        )
        combined_df = self._loads.unionByName(self._saves, allowMissingColumns=True)
        self.job = StreamJob(combined_df, self._apply, state / "checkpoint")
        for table in (self._waiting, alerts):
            if not table.exists():
                table.append(
                    create_local_dataframe(state.spark, [], self._loads.schema)
                )

    def close(self) -> None:
        """Treat the input as complete and raise alerts for all pending loads."""
        self._raise_alerts(F.lit(True))

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        loads_df = batch_df.filter(F.isnotnull("ended_ts")).select(*self._loads.columns)
        commits_df = batch_df.filter(F.isnotnull("saved_ts")).select(
            *self._saves.columns
        )
        previous_ts = F.lit(self._commits.notes().get("last_save")).cast(
            "timestamp_ntz"
        )
        (latest_ts,) = commits_df.agg(
            F.greatest(F.max("saved_ts"), previous_ts).cast("string")
        ).first()
        self._commits.append(commits_df, batch_id, last_save=latest_ts)

        stored_commits_df = self._commits.read_dates(
            _days_spanned(loads_df, "ended_ts", self.within)
        )
        dates = _days_spanned(commits_df, "saved_ts", -self.within)
        pending_df = find_uncommitted_loads(
            self._waiting.read_dates(dates), commits_df, self.within
        )
        new_pending_df = find_uncommitted_loads(
            loads_df, stored_commits_df, self.within
        )
        self._waiting.replace_dates(dates, pending_df.union(new_pending_df))

        if self.lateness is not None:
            cutoff = F.lit(latest_ts).cast("timestamp_ntz") - F.lit(
                self.within + self.lateness
            )
            self._raise_alerts(
                (F.col(self._day) <= date_of(cutoff)) & (F.col("ended_ts") < cutoff)
            )

    def _raise_alerts(self, is_overdue: Column) -> None:
        """Move overdue loads to the alerts table, dropping duplicates from replayed micro-batches."""
        overdue_df = self._waiting.read().filter(is_overdue)
        if dates := days_in(overdue_df.select(self._day)):
            alerted_df = self.alerts.read_dates(dates)
            self.alerts.append(
                overdue_df.distinct().join(alerted_df, "attempt_id", "left_anti")
            )
            self._waiting.replace_dates(
                dates, self._waiting.read_dates(dates).filter(~is_overdue)
            )


def _days_spanned(df: DataFrame, ts_column: str, offset: timedelta) -> set[str | None]:
    """Return the dates spanned by each timestamp and its `offset` (at most a day either way)."""
    boundary_dates = F.array(
        date_of(ts_column), date_of(F.col(ts_column) + F.lit(offset))
    )
    return days_in(df.select(F.explode(boundary_dates)))


def _union_with_stored(df: DataFrame, table: SnapshotTable) -> DataFrame:
    """Union `df` with the matching columns of `table`, if the table exists."""
    return df.union(table.read().select(*df.columns)) if table.exists() else df
