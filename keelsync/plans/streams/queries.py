"""Plans that replay a standard table through a streaming job.

Each plan writes its full input table to a landing zone in two deliveries. After the first, the
stream is drained and stopped. The job is recreated for the second, so it resumes from persisted
state only.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.defaults import BATCH_SIZE
from keelsync.functions.hashing import is_sampled
from keelsync.functions.predicates import is_between
from keelsync.layout import EVENTS
from keelsync.operators.conform import ACCEPTED, project
from keelsync.operators.extract import find_batch_end
from keelsync.plans.workspace import Workspace, with_cursor
from keelsync.session import session_with
from keelsync.sources.dataset import MAIN_JOB, SCHEMAS
from keelsync.sources.landing import ExportLandingZone, Landing
from keelsync.sources.tables import AppendTable, DatedTable, KeyedTable, SnapshotTable
from keelsync.streaming import monitors, replication
from keelsync.streaming.runner import StreamJob
from keelsync.streaming.scores import LiveSplit


def stream_sync(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream the source in order through the quality-gated sync; return the destination and cursor.

    `bytes_per_batch` controls how much is reprocessed after a failure. It does not affect the
    result.
    """
    workspace = Workspace(spark, data_dir)
    destination = workspace.stored_copy()
    source_df = workspace.table("src_events")
    workspace.adopt_main_cursor()
    landing = Landing(workspace.folder / "landing", EVENTS.schema, bytes_per_batch)
    make_job = partial(
        replication.follow_source,
        MAIN_JOB,
        landing.stream(),
        destination,
        EVENTS,
        workspace.state,
    )

    # End the first delivery half a batch past the saved cursor, even within a watermark tie.
    end_cursor = find_batch_end(
        source_df, EVENTS, workspace.cursors.load(MAIN_JOB, EVENTS), BATCH_SIZE // 2
    )
    for delivery_df in _split_deliveries(
        project(source_df, EVENTS), is_between(Cursor(), end_cursor, EVENTS)
    ):
        landing.land_in_order(delivery_df, [EVENTS.watermark, EVENTS.key])
        make_job().drain()
    return with_cursor(destination.read(), workspace.cursors.load(MAIN_JOB, EVENTS))


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per event from a feed with out-of-order and duplicate records."""
    workspace = Workspace(spark, data_dir)
    landing, deliveries = _prepare_unordered_deliveries(
        workspace, "event_feed", "delivery_id"
    )
    table = KeyedTable(workspace.folder / "current", EVENTS.key)
    quarantine = AppendTable(workspace.folder / "quarantine")
    order_by = ["updated_ts", "delivery_id"]
    make_job = partial(
        replication.follow_feed,
        landing.stream(),
        table,
        EVENTS,
        order_by,
        quarantine,
        workspace.state,
    )
    _replay_deliveries(make_job, {landing: deliveries})
    return table.read()


def stream_validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed exports and count accepted and quarantined lines by file and verdict."""
    workspace = Workspace(spark, data_dir)
    landing = ExportLandingZone(workspace.folder / "landing")
    table, quarantine = (
        AppendTable(workspace.folder / name) for name in ("events", "quarantine")
    )
    make_job = partial(
        replication.validate_exports,
        landing.stream(),
        table,
        EVENTS,
        quarantine,
        workspace.state,
    )
    _replay_deliveries(
        make_job,
        {
            landing: _split_deliveries(
                workspace.table("export_lines"), _in_half_sample("file_name")
            )
        },
    )

    accepted_df = table.read().select("file_name", F.lit(ACCEPTED).alias("verdict"))
    results_df = accepted_df.union(quarantine.read().select("file_name", "verdict"))
    return results_df.groupBy("file_name", "verdict").agg(
        F.count("*").alias("line_count")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's change records, regardless of how late a duplicate arrives."""
    workspace = Workspace(spark, data_dir)
    landing, deliveries = _prepare_unordered_deliveries(
        workspace, "event_feed", "delivery_id"
    )
    table = DatedTable(workspace.folder / "changes", "change_date")
    make_job = partial(
        replication.drop_redeliveries, landing.stream(), table, EVENTS, workspace.state
    )
    _replay_deliveries(make_job, {landing: deliveries})
    return table.read().select(*EVENTS.columns)


def stream_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed volume, invalid records and arrival lag per 20-minute window as data arrives."""
    workspace = Workspace(spark, data_dir)
    stream_workspace = Workspace(
        session_with(spark, {"spark.sql.shuffle.partitions": "4"}), data_dir
    )
    landing, deliveries = _prepare_unordered_deliveries(
        stream_workspace, "event_feed", "delivery_id"
    )
    table = KeyedTable(workspace.folder / "metrics", "window_start")
    make_job = partial(
        monitors.track_feed, landing.stream(), table, EVENTS, workspace.state
    )
    _replay_deliveries(make_job, {landing: deliveries})
    return table.read()


def stream_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's last commit, subsequent failures and alert status as attempts arrive."""
    workspace = Workspace(spark, data_dir)
    landing, deliveries = _prepare_unordered_deliveries(
        workspace, "task_attempts", "attempt_id"
    )
    health_table = SnapshotTable(workspace.folder / "health")
    make_job = partial(
        monitors.track_health, landing.stream(), health_table, workspace.state
    )
    _replay_deliveries(make_job, {landing: deliveries})
    return health_table.read()


def stream_uncommitted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream attempts and commits to find loads with no cursor commit within one poll interval."""
    workspace = Workspace(spark, data_dir)
    attempts, attempt_deliveries = _prepare_unordered_deliveries(
        workspace, "task_attempts", "attempt_id"
    )
    commits, commit_deliveries = _prepare_unordered_deliveries(
        workspace, "cursor_commits", "commit_id"
    )
    alerts_table = DatedTable(workspace.folder / "alerts", "day")
    make_monitor = partial(
        monitors.CommitMonitor,
        attempts.stream(),
        commits.stream(),
        alerts_table,
        workspace.state,
    )
    _replay_deliveries(
        lambda: make_monitor().job,
        {attempts: attempt_deliveries, commits: commit_deliveries},
    )
    make_monitor().close()
    return alerts_table.read().drop("day")


def stream_client_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new scores into the client table and return the published split."""
    workspace = Workspace(spark, data_dir)
    landing, deliveries = _prepare_unordered_deliveries(
        workspace, "client_rescores", "rescore_id"
    )
    live_split = LiveSplit(workspace.folder / "campaign")
    make_job = partial(
        live_split.follow, workspace.table("scored_clients"), landing.stream()
    )
    _replay_deliveries(make_job, {landing: deliveries})
    return live_split.split.read()


def _replay_deliveries(
    make_job: Callable[[], StreamJob], deliveries: Mapping[Landing, Sequence[DataFrame]]
) -> None:
    for delivery_dfs in zip(*deliveries.values(), strict=True):
        for landing, df in zip(deliveries, delivery_dfs, strict=True):
            landing.land(df)
        make_job().drain()


def _prepare_unordered_deliveries(
    workspace: Workspace, table_name: str, id_column: str
) -> tuple[Landing, list[DataFrame]]:
    """Return a landing zone for a table, and its rows split into two unordered deliveries."""
    landing = Landing(workspace.folder / "landing" / table_name, SCHEMAS[table_name])
    return landing, _split_deliveries(
        workspace.table(table_name), _in_half_sample(id_column)
    )


def _split_deliveries(df: DataFrame, in_first_delivery: Column) -> list[DataFrame]:
    return [df.filter(in_first_delivery), df.filter(~in_first_delivery)]


def _in_half_sample(column: str) -> Column:
    return is_sampled(column, 0.5, seed="delivery")
