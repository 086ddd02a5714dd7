"""Plans that run the incremental sync from end to end, on stored copies of the standard tables."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.defaults import BATCH_SIZE
from keelsync.errors import QualityCheckFailed
from keelsync.functions.clock import timestamp_literal
from keelsync.functions.pairs import max_cursor_pair, pair_columns
from keelsync.functions.predicates import is_after, is_complete
from keelsync.jobs.bulk import Backfill
from keelsync.jobs.fleet import JobOutcome, run_jobs
from keelsync.jobs.setup import inspect_tables, seed, ensure_destination
from keelsync.jobs.sync import RunReport, SyncJob
from keelsync.jobs.totals import GROUP, DailyTotals
from keelsync.layout import EVENTS, Layout
from keelsync.operators.extract import backlog
from keelsync.operators.merge import (
    differs,
    get_latest_per_key,
    new,
    old,
    join_old_and_new,
)
from keelsync.operators.reconcile import hash_text_columns, classify_source_keys
from keelsync.operators.stacking import count_rows_per_table, union_with_label
from keelsync.plans.workspace import CURSOR_COLUMNS, Workspace, with_cursor, with_label
from keelsync.session import create_local_dataframe, materialize, run_concurrently
from keelsync.sources.catalog import RepointedTable
from keelsync.sources.dataset import table_path
from keelsync.sources.frames import FrameSource
from keelsync.sources.staging import unheld
from keelsync.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    WatermarkDatedTable,
)

# Key and watermark columns for each table replicated by `sync_many_tables`.
_SYNCED_TABLES = {
    "src_events": ("event_id", "updated_ts"),
    "orders": ("o_orderkey", "o_orderdate"),
    "events": ("event_id", "ts"),
}
_WEEKLY_POLLS = (datetime(2026, 3, 7), datetime(2026, 3, 14), datetime(2026, 3, 21))


def incremental_load_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the load task: merge the main job's next batch; report row counts and new cursor."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(workspace.stored_copy())
    batch = job.load()
    counts_df = job.destination.read().agg(
        F.lit(batch.row_count).cast("bigint").alias("loaded_rows"),
        F.count("*").alias("destination_rows"),
    )
    return with_cursor(counts_df, batch.cursor)


def incremental_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job once and return the destination with the committed cursor."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(workspace.stored_copy())
    run = job.run()
    return with_cursor(
        _flag_batch_rows(job.destination.read(), run), job.saved_cursor()
    )


def first_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new job once and return the destination it creates with the committed cursor."""
    workspace = Workspace(spark, data_dir)
    job = workspace.job(KeyedTable(workspace.folder / "destination", EVENTS.key))
    job.run()
    return with_cursor(job.destination.read(), job.saved_cursor())


def resume_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the job after one run and return the batch it stages using only the saved cursor."""
    workspace = Workspace(spark, data_dir)
    destination = workspace.stored_copy()
    workspace.main_job(destination).run()
    return workspace.job(destination).stage().rows


def sync_until_caught_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the main job's backlog in at most five quality-gated runs, plus a final empty run."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(workspace.stored_copy())
    backlog_count = backlog(job.source.read(), EVENTS, job.saved_cursor()).count()
    job.batch_size = max(BATCH_SIZE, math.ceil(backlog_count / 5))

    report = []
    previous_count = job.destination.read().count()
    for run_no, run in enumerate(job.run_until_caught_up(), start=1):
        # The merge never deletes, so the row count increase equals the number of inserts.
        inserted_count = run.destination_rows - previous_count
        previous_count = run.destination_rows
        report.append(
            (run_no, run.loaded_rows, inserted_count, run.destination_rows, *run.cursor)
        )
    return create_local_dataframe(
        spark,
        report,
        "run_no int, loaded_rows bigint, inserted_rows bigint, destination_rows bigint, "
        + CURSOR_COLUMNS,
    )


def idempotent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts: stop after staging, stop after merging, then complete two runs.

    Each attempt uses a new job instance, so it relies only on previously persisted state.
    """
    workspace = Workspace(spark, data_dir)
    destination = workspace.stored_copy()
    source_df = workspace.table("src_events")
    workspace.adopt_main_cursor()
    attempts: list[Callable[[SyncJob], int]] = [
        lambda job: job.stage().row_count,
        lambda job: job.load().row_count,
        lambda job: job.run().loaded_rows,
        lambda job: job.run().loaded_rows,
    ]
    progress, snapshots = [], {}
    for attempt_no, attempt in enumerate(attempts, start=1):
        job = workspace.job(destination)
        progress.append((attempt_no, attempt(job), *job.saved_cursor()))
        snapshots[attempt_no] = hash_text_columns(destination.read(), EVENTS)

    counts_df = (
        join_old_and_new(
            union_with_label(snapshots, "attempt"),
            hash_text_columns(source_df, EVENTS),
            EVENTS.key,
            "left",
        )
        .groupBy("attempt")
        .agg(
            F.count("*").alias("destination_rows"),
            F.count_if(~differs(EVENTS.columns)).alias("current_rows"),
        )
    )
    count_columns = ["staged_rows", "destination_rows", "current_rows"]
    return (
        create_local_dataframe(
            spark, progress, f"attempt int, staged_rows bigint, {CURSOR_COLUMNS}"
        )
        .join(counts_df, "attempt", "left")
        .fillna(0, count_columns)
        .select("attempt", *count_columns, "cursor_watermark", "cursor_key")
    )


def gated_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same sync on a valid and an invalid destination; only the first commits a cursor."""
    workspace = Workspace(spark, data_dir)

    def load_and_commit(table_name: str) -> tuple:
        job = workspace.main_job(workspace.stored_copy(table_name), table_name)
        batch = job.load()
        try:
            report = job.commit(batch.cursor)
        except QualityCheckFailed as exc:
            report = exc.report
        return table_name, batch.row_count, *report, *job.saved_cursor()

    return create_local_dataframe(
        spark,
        run_concurrently(spark, load_and_commit, ["dst_events", "replica_events"]),
        "destination string, loaded_rows bigint, destination_rows bigint, duplicate_keys bigint, "
        f"null_rows bigint, verdict string, {CURSOR_COLUMNS}",
    )


def sync_changing_source(
    spark: SparkSession, data_dir: str, poll_times: tuple[datetime, ...] = _WEEKLY_POLLS
) -> DataFrame:
    """Replay the feed as a periodically polled source and return each event's final state.

    At each of `poll_times`, and once more at the end, the source contains the latest record
    received for each event. Updated events are reloaded; those behind the cursor are missed.
    """
    workspace = Workspace(spark, data_dir)
    feed_df = workspace.table("event_feed").filter(is_complete(EVENTS))
    destination = KeyedTable(workspace.folder / "destination", EVENTS.key)
    load_log = AppendTable(workspace.folder / "load_log")
    arrival_filters = [
        *(
            F.col("landed_ts") < timestamp_literal(poll_time)
            for poll_time in poll_times
        ),
        F.lit(True),
    ]
    for poll_no, has_arrived in enumerate(arrival_filters, start=1):
        source_df = get_latest_per_key(
            feed_df.filter(has_arrived), [EVENTS.key], ["updated_ts", "delivery_id"]
        )
        run = workspace.job(
            destination, source=FrameSource.of(source_df), batch_size=None
        ).run()
        load_log.append(run.batch.select(EVENTS.key, F.lit(poll_no).alias("poll_no")))

    load_stats_df = (
        load_log.read()
        .groupBy(EVENTS.key)
        .agg(
            F.max("poll_no").alias("last_round"),
            F.count("*").cast("int").alias("times_loaded"),
        )
    )
    return join_old_and_new(
        destination.read().join(load_stats_df, EVENTS.key),
        source_df,
        EVENTS.key,
        "right",
    ).select(
        new(EVENTS.key),
        *map(old, [*EVENTS.value_columns, "last_round"]),
        F.zeroifnull(old("times_loaded")).alias("times_loaded"),
        (~differs(EVENTS.value_columns)).alias("is_current"),
    )


def sync_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog with a one-day lookback and label the late-arriving rows it recovers."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(
        workspace.stored_copy(), batch_size=None, lookback=timedelta(days=1)
    )
    before_df = job.destination.read()
    cursor = job.saved_cursor()
    batch_df = job.run().batch

    is_backlog = is_after(cursor, EVENTS)
    action = (
        F.when(F.col("status") == "equal", "reread")
        .otherwise("recovered")
        .alias("action")
    )
    actions_df = classify_source_keys(
        batch_df.filter(~is_backlog), before_df, EVENTS
    ).select(EVENTS.key, action)
    actions_df = actions_df.union(
        batch_df.filter(is_backlog).select(EVENTS.key, F.lit("backlog"))
    )
    return with_label(job.destination.read(), actions_df, "kept")


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a date-partitioned table; count rows removed and added per date."""
    workspace = Workspace(spark, data_dir)
    table = WatermarkDatedTable(workspace.folder / "destination", EVENTS)
    table.create_if_absent(workspace.table("dst_events"))
    before_df = table.read()
    batch_df = table.with_date(workspace.main_job(table, batch_size=None).run().batch)
    dfs_by_metric = {
        "rows_before": before_df,
        "removed_rows": before_df.join(batch_df, EVENTS.key, "left_semi"),
        "added_rows": batch_df,
        "rows_after": table.read(),
    }
    is_touched = F.col("removed_rows") + F.col("added_rows") > 0
    return count_rows_per_table(dfs_by_metric, F.col(table.date_column)).withColumn(
        "is_touched", is_touched
    )


def resumable_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by date, stopping halfway and resuming, then summarize each date partition."""
    workspace = Workspace(spark, data_dir)
    table = WatermarkDatedTable(workspace.folder / "destination", EVENTS)
    partial_backfill = Backfill(workspace.job(table))
    partial_backfill.run(max_dates=len(partial_backfill.progress.pending) // 2)
    resumed_backfill = Backfill(workspace.job(table))
    resumed_backfill.run()

    completed_dates = [
        (date.fromisoformat(day), attempt_no)
        for day, attempt_no in resumed_backfill.progress.finished.items()
    ]
    partition_stats_df = (
        table.read()
        .groupBy("updated_date")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            *pair_columns(max_cursor_pair(EVENTS)),
        )
    )
    attempts_df = create_local_dataframe(
        spark, completed_dates, "updated_date date, attempt int"
    )
    return attempts_df.join(partition_stats_df, "updated_date")


def sync_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync three tables twice, each with its own key and watermark.

    A rejected load does not stop the other jobs.
    """
    workspace = Workspace(spark, data_dir)

    def make_job(table_name: str) -> SyncJob:
        key, watermark = _SYNCED_TABLES[table_name]
        source_df = spark.read.parquet(table_path(data_dir, table_name))
        return workspace.job(
            KeyedTable(workspace.folder / table_name, key),
            table_name,
            FrameSource.of(source_df),
            layout=Layout.like(source_df.schema, key, watermark),
            batch_size=None,
            quarantine=SnapshotTable(workspace.folder / "quarantine" / table_name),
        )

    jobs = run_concurrently(spark, make_job, _SYNCED_TABLES)
    outcomes = zip(run_jobs(jobs), run_jobs(jobs), strict=True)
    summaries = {
        first_run.job.name: _summary(first_run, second_run)
        for first_run, second_run in outcomes
    }
    return union_with_label(summaries, "table_name")


def provision_and_verify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed a job's catalog tables, sync, reseed, catch up, and inspect both tables."""
    workspace = Workspace(spark, data_dir)
    run_id = uuid4().hex
    # No key skew is possible: both tables are new, and seeding and syncing reject duplicate keys.
    source, destination = (
        RepointedTable(
            workspace.folder / side,
            f"keelsync_{side}_{run_id}.events",
            EVENTS.key,
            may_be_skewed=False,
        )
        for side in ("source", "destination")
    )
    job = workspace.job(destination, source=FrameSource(source.read))
    events_df = workspace.table("src_events")
    feed_df = workspace.table("event_feed")
    latest_df = get_latest_per_key(
        feed_df.filter(is_complete(EVENTS)), [EVENTS.key], ["delivery_id"]
    )
    layout = Layout.like(events_df.schema, EVENTS.key, EVENTS.watermark)

    seeded_count = seed(source, layout, events_df, hold=unheld)
    ensure_destination(job)
    job.run()
    seeded_count += seed(source, layout, latest_df, overwrite=EVENTS.value_columns)
    ensure_destination(job)
    *_, last_run = replace(job, batch_size=None).run_until_caught_up()

    # The data files are immutable and remain readable after the catalog entries are dropped.
    report_df = inspect_tables(
        job, hold=unheld, row_count=seeded_count + last_run.destination_rows
    )
    for table in (source, destination):
        spark.sql(
            "DROP NAMESPACE IDENTIFIER(?) CASCADE", [table.name.removesuffix(".events")]
        )
    return report_df


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog and incrementally update daily counts and amounts per event type."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(workspace.stored_copy(), batch_size=None)
    totals = DailyTotals(job, SnapshotTable(workspace.folder / "totals"))
    before_df = totals.refresh()
    totals.run()

    event_count = F.col("event_count")
    group_key = F.struct(*GROUP)
    baseline_df = before_df.select(
        group_key.alias("group"), event_count.alias("count_before")
    )
    count_change = (event_count - F.zeroifnull("count_before")).alias("count_change")
    after_df = totals.table.read().withColumn("group", group_key)
    return after_df.join(baseline_df, "group", "left").select(
        *GROUP, event_count, count_change, "amount_total"
    )


def _flag_batch_rows(destination_df: DataFrame, run: RunReport) -> DataFrame:
    batch_keys_df = run.batch.select(EVENTS.key, F.lit(True).alias("in_batch"))
    return with_label(destination_df, batch_keys_df, default=False)


def _summary(first_run: JobOutcome, second_run: JobOutcome) -> DataFrame:
    """Summarize two runs of a job in one row, re-raising any error other than a rejected load."""
    for outcome in (first_run, second_run):
        if outcome.status == "failed":
            raise outcome.error
    job = first_run.job
    watermark, key = job.saved_cursor().literals(job.layout)
    dfs_by_metric = {
        "source_rows": job.source.read(),
        "set_aside_rows": job.quarantine.read(),
        "stored_rows": job.destination.read(),
    }
    return count_rows_per_table(dfs_by_metric).withColumns(
        {
            "status": F.lit(first_run.status),
            "cursor_watermark": watermark.cast("timestamp_ntz"),
            "cursor_key": key.cast("bigint"),
            "second_run_rows": F.lit(second_run.loaded_rows).cast("bigint"),
        }
    )
