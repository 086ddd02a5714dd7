import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.errors import (
    ConstraintViolation,
    DataError,
    QualityCheckFailed,
    CursorDecodeError,
)
from keelsync.jobs.bulk import Backfill, Extract
from keelsync.jobs.fleet import run_jobs
from keelsync.jobs.maintenance import mirror_table, roll_back
from keelsync.jobs.setup import inspect_tables, ensure_destination
from keelsync.jobs.sync import SyncJob
from keelsync.layout import EVENTS, Layout
from keelsync.operators.cursor_audit import (
    classify_cursor_movements,
    find_unverified_commits,
)
from keelsync.operators.history import change_log
from keelsync.operators.run_metrics import summarize_runs
from keelsync.session import create_local_dataframe, materialize
from keelsync.sources.catalog import CatalogTable
from keelsync.sources.frames import FrameSource
from keelsync.sources.journal import CursorStore
from keelsync.sources.tables import KeyedTable, SnapshotTable, WatermarkDatedTable
from tests.building import FIVE_EVENTS, at, event, events
from tests.comparing import collect_sorted_rows, collect_sorted_values

CAUGHT_UP_CURSOR = Cursor(at("09:40"), 5)


@pytest.fixture
def job_over(spark, folder):
    """Return a factory that builds a new job from source rows, sharing destination and state."""

    def make_job(rows, name="main", destination=None, **job_kwargs) -> SyncJob:
        destination = destination or KeyedTable(folder / name, EVENTS.key)
        source = FrameSource.of(events(spark, rows))
        return SyncJob(name, source, destination, folder / "state", **job_kwargs)

    return make_job


@pytest.fixture
def loaded(spark, job_over) -> SyncJob:
    """Return a job with the five events already loaded and its cursor at the last one."""
    job = job_over(FIVE_EVENTS)
    job.destination.replace(events(spark, FIVE_EVENTS))
    job.cursors.save(job.name, CAUGHT_UP_CURSOR)
    return job


@pytest.fixture
def python_in_berlin():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TZ", "CET-1CEST,M3.5.0,M10.5.0/3")
        time.tzset()
        yield
    time.tzset()


def test_first_run_creates_destination_and_cursor(job_over):
    job = job_over(FIVE_EVENTS)
    report = job.run()
    assert (report.loaded_rows, report.destination_rows, report.cursor) == (
        5,
        5,
        CAUGHT_UP_CURSOR,
    )
    assert collect_sorted_rows(job.destination.read()) == FIVE_EVENTS
    assert job_over([]).saved_cursor() == CAUGHT_UP_CURSOR


def test_batches_splitting_watermark_tie_load_each_row_exactly_once(job_over):
    runs = job_over(FIVE_EVENTS, batch_size=3).run_until_caught_up()
    assert [
        (collect_sorted_values(run.batch, "event_id"), run.cursor) for run in runs
    ] == [
        ([1, 2, 3], (at("09:20"), 3)),
        ([4, 5], CAUGHT_UP_CURSOR),
        ([], CAUGHT_UP_CURSOR),
    ]


def test_watermarks_one_microsecond_apart_are_each_loaded_once(job_over):
    job = job_over(
        [event(2, "10:00:00.123456"), event(1, "10:00:00.123457")], batch_size=1
    )
    assert [run.cursor.key for run in job.run_until_caught_up()] == [2, 1, 1]


def test_sync_loads_updates_but_ignores_deletes_and_rows_before_cursor(
    loaded, job_over
):
    updated_row = event(2, "10:00", "second")
    boundary_row = event(6, "09:40")
    late_rows = [event(0, "09:40"), event(7, "09:30")]
    report = job_over([updated_row, *FIVE_EVENTS[2:], boundary_row, *late_rows]).run()
    assert (report.loaded_rows, report.cursor) == (2, (at("10:00"), 2))
    expected = [FIVE_EVENTS[0], updated_row, *FIVE_EVENTS[2:], boundary_row]
    assert collect_sorted_rows(loaded.destination.read()) == expected


def test_empty_batch_writes_nothing_and_preserves_cursor(loaded):
    folders = loaded.destination.folder.glob("*")
    assert loaded.run().loaded_rows == 0
    assert (loaded.destination.folder.glob("*"), loaded.saved_cursor()) == (
        folders,
        CAUGHT_UP_CURSOR,
    )


@pytest.mark.parametrize(
    "bad_row", [event(6, "10:05"), event(7, "10:05", payload=None)]
)
def test_invalid_batch_leaves_destination_and_cursor_unchanged(
    loaded, job_over, bad_row
):
    with pytest.raises(ConstraintViolation):
        job_over([event(6, "10:00"), bad_row]).run()
    assert (collect_sorted_rows(loaded.destination.read()), loaded.saved_cursor()) == (
        FIVE_EVENTS,
        CAUGHT_UP_CURSOR,
    )


@pytest.mark.parametrize(
    "new_rows", [[event(6, "10:00")], []], ids=["batch", "empty batch"]
)
def test_failed_quality_check_keeps_rows_without_advancing_cursor(
    spark, loaded, job_over, new_rows
):
    rows_with_duplicate = [FIVE_EVENTS[0], *FIVE_EVENTS]
    loaded.destination.replace(events(spark, rows_with_duplicate))
    with pytest.raises(QualityCheckFailed):
        job_over(new_rows).run()
    assert (
        collect_sorted_rows(loaded.destination.read()) == rows_with_duplicate + new_rows
    )
    assert loaded.saved_cursor() == CAUGHT_UP_CURSOR
    assert collect_sorted_rows(loaded.run_log.history(), "task_name", "outcome") == [
        ("check", "failed"),
        ("load", "success"),
    ]


@pytest.mark.parametrize("stop_after", [SyncJob.stage, SyncJob.load])
def test_restart_after_interruption_matches_clean_run(job_over, stop_after):
    stop_after(job_over(FIVE_EVENTS))
    restarted = job_over(FIVE_EVENTS)
    assert restarted.saved_cursor() == Cursor()
    assert restarted.run().loaded_rows == 5
    assert collect_sorted_rows(restarted.destination.read()) == FIVE_EVENTS


def test_corrupt_cursor_fails_job_until_new_cursor_is_saved(loaded):
    # Simulate a corrupt commit with truncated JSON.
    Path(loaded.cursors.folder.path, "job-main", "0000000002.json").write_text(
        '{"cursor_json": '
    )
    with pytest.raises(CursorDecodeError):
        loaded.run()
    loaded.cursors.save("main", Cursor(at("09:20"), 4))
    assert loaded.run().loaded_rows == 1


def test_source_missing_declared_column_raises(spark, folder):
    source = FrameSource.of(events(spark, FIVE_EVENTS).drop("payload"))
    with pytest.raises(ValueError, match="payload"):
        SyncJob("main", source, KeyedTable(folder / "table", EVENTS.key), folder).run()


def test_lookback_recovers_late_rows_without_rewinding_cursor(loaded, job_over):
    late_rows = [event(6, "08:40"), event(7, "08:39:59.999999")]
    runs = list(
        job_over(
            FIVE_EVENTS[:4] + late_rows, lookback=timedelta(hours=1)
        ).run_until_caught_up()
    )
    assert [(run.loaded_rows, run.cursor) for run in runs] == [(5, CAUGHT_UP_CURSOR)]
    assert collect_sorted_values(loaded.destination.read(), "event_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_lookback_rows_do_not_count_toward_batch_size(loaded, job_over):
    source_rows = [*FIVE_EVENTS, event(6, "10:00"), event(7, "10:01")]
    assert (
        job_over(source_rows, lookback=timedelta(hours=1), batch_size=1)
        .run()
        .cursor.key
        == 6
    )


def test_monitoring_operators_read_run_log_and_cursor_history(job_over):
    job = job_over(FIVE_EVENTS, name="nightly/eu", batch_size=3)
    assert job.cursors.history().count() == 0
    job.run(run_ts=at("10:00"))
    job.run(run_ts=at("10:20"), try_number=2)
    job.cursors.save(job.name, Cursor())
    attempts_df = job.run_log.history()
    commits_df = job.cursors.history()
    assert collect_sorted_rows(
        summarize_runs(attempts_df), "run_ts", "retries", "loaded_rows", "status"
    ) == [
        (at("10:00"), 0, 3, "committed"),
        (at("10:20"), 3, 2, "committed"),
    ]
    movements = collect_sorted_rows(
        classify_cursor_movements(commits_df), "commit_id", "movement"
    )
    assert [movement for _, movement in movements] == ["first", "forward", "back"]
    assert collect_sorted_values(
        find_unverified_commits(commits_df, attempts_df), "reason"
    ) == ["manual"]


@pytest.mark.usefixtures("python_in_berlin")
def test_string_keys_and_tz_aware_watermarks_in_ambiguous_dst_hour(spark, folder):
    layout = Layout.declare(
        [("name", "text"), ("changed", "timestamptz")], "name", "changed"
    )
    times = [datetime(2026, 10, 25, hour, 30, tzinfo=UTC) for hour in (0, 1)]
    source = FrameSource.of(
        create_local_dataframe(spark, zip("ba", times, strict=True), layout.schema)
    )
    job = SyncJob(
        "names", source, KeyedTable(folder / "table", "name"), folder, layout, 1
    )
    assert [run.loaded_rows for run in job.run_until_caught_up()] == [1, 1, 0]
    assert job.saved_cursor() == (times[1], "a")


def test_incrementing_key_can_be_used_as_watermark(spark, folder):
    layout = Layout.declare([("id", "bigint")], "id", "id")
    source = FrameSource.of(spark.range(3))
    table = KeyedTable(folder / "table", "id")
    job = SyncJob("ids", source, table, folder, layout, batch_size=2)
    assert [run.cursor for run in job.run_until_caught_up()] == [(1, 1), (2, 2), (2, 2)]
    with pytest.raises(ValueError, match="look back"):
        SyncJob("ids", source, table, folder, layout, lookback=timedelta(hours=1))


def test_partitioned_source_prunes_dates_before_cursor(spark, tmp_path):
    df = events(spark, [event(day, "09:00", day=day) for day in (1, 2, 3)])
    path = str(tmp_path / "source")
    df.withColumn("day", F.col("updated_ts").cast("date")).write.partitionBy(
        "day"
    ).parquet(path)
    cursor = Cursor(at("08:00", day=2), 0)
    batch_df = FrameSource.parquet(spark, path, "day").extract(
        EVENTS, cursor, None, cursor
    )
    # Corrupt the first partition so the read fails unless it is pruned.
    for file in Path(path, "day=2026-01-01").glob("*.parquet"):
        file.write_text("not parquet")
    assert collect_sorted_values(batch_df, "event_id") == [2, 3]


def test_catalog_source_reads_rows_added_between_runs(spark, folder):
    events(spark, FIVE_EVENTS[:2]).write.saveAsTable("growing_events")
    source = FrameSource.catalog(spark, "default.growing_events")
    job = SyncJob("main", source, KeyedTable(folder / "table", EVENTS.key), folder)
    assert job.run().loaded_rows == 2
    events(spark, FIVE_EVENTS[2:]).write.insertInto("growing_events")
    assert job.run().loaded_rows == 3


def test_catalog_destination_without_merge_support_saves_no_cursor(spark, job_over):
    table = CatalogTable(spark, "default.plain_events", EVENTS.key, "parquet")
    job = job_over(FIVE_EVENTS, destination=table)
    with pytest.raises(PySparkException, match="UNSUPPORTED_FEATURE.*MERGE INTO"):
        job.run()
    assert (table.read().columns, job.saved_cursor()) == (EVENTS.columns, Cursor())


def test_failing_job_does_not_stop_other_jobs(spark, folder, job_over):
    quarantine = SnapshotTable(folder / "quarantine")
    missing_source_job = job_over([], "unreachable")
    missing_source_job.source = FrameSource.parquet(spark, f"{folder.path}/nowhere")
    jobs = [
        job_over(FIVE_EVENTS * 2, "repeated"),
        missing_source_job,
        job_over([*FIVE_EVENTS, event(6, None)], "sound", quarantine=quarantine),
    ]
    assert [(outcome.status, outcome.loaded_rows) for outcome in run_jobs(jobs)] == [
        ("refused", 0),
        ("failed", 0),
        ("loaded", 5),
    ]
    assert collect_sorted_values(jobs[0].cursors.history(), "job_name") == ["sound"]
    assert collect_sorted_rows(quarantine.read()) == [event(6, None)]


def test_new_extract_overwrites_previous_extract(spark, folder):
    extract = Extract(folder, EVENTS)
    source_df = events(spark, [*FIVE_EVENTS, event(0, "09:00", day=2)])
    extract.take(source_df, Cursor())
    extract.take(source_df, Cursor(at("09:20"), 3))
    assert collect_sorted_values(extract.read(), "event_id") == [0, 4, 5]
    metadata = extract.notes()
    assert (metadata["row_count"], metadata["last_pair"]) == (
        3,
        Cursor(at("09:00", day=2), 0).to_json(),
    )
    partitions = {Path(file).parent.name for file in extract.read().inputFiles()}
    assert partitions == {"updated_date=2026-01-01", "updated_date=2026-01-02"}


def test_backfill_resumes_and_defers_changed_rows_to_incremental_sync(folder, job_over):
    table = WatermarkDatedTable(folder / "dated", EVENTS)
    source_rows = [event(day, "09:00", day=day) for day in (1, 2, 3)]
    first_job = job_over(source_rows, destination=table)
    assert not Backfill(first_job).run(max_dates=1)
    assert first_job.saved_cursor() == Cursor()
    backfilled_files = set(table.read().inputFiles())

    updated_source_rows = [event(1, "10:00", "second", day=3), *source_rows[1:]]
    late_row = event(9, "23:00", day=1)
    second_job = job_over([*updated_source_rows, late_row], destination=table)
    assert Backfill(second_job).run()
    assert backfilled_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(), *EVENTS.columns) == source_rows
    assert second_job.saved_cursor() == (at("09:00", day=3), 3)

    second_job.run()
    assert Backfill(second_job).run()
    assert collect_sorted_rows(table.read(), *EVENTS.columns) == updated_source_rows
    assert second_job.saved_cursor() == (at("10:00", day=3), 1)


@pytest.mark.parametrize(
    "bad_row", [event(6, None), event(6, "09:00", None), event(5, "09:00")]
)
def test_backfill_with_invalid_rows_saves_no_cursor(folder, job_over, bad_row):
    job = job_over(
        [*FIVE_EVENTS, bad_row], destination=WatermarkDatedTable(folder / "t", EVENTS)
    )
    with pytest.raises(ConstraintViolation):
        Backfill(job).run()
    assert (job.destination.exists(), job.saved_cursor()) == (False, Cursor())


def test_backfill_advances_older_cursor_only_after_quality_check_passes(
    spark, folder, job_over
):
    table = WatermarkDatedTable(folder / "dated", EVENTS)
    job = job_over([event(1, "09:00"), event(1, "09:00", day=2)], destination=table)
    job.cursors.save(job.name, Cursor(at("08:00"), 0))
    assert not Backfill(job).run(max_dates=1)
    with pytest.raises(QualityCheckFailed):
        Backfill(job).run()
    assert job.saved_cursor() == (at("08:00"), 0)

    table.replace_dates(["2026-01-01"], table.read_dates([]))
    assert Backfill(job).run()
    assert job.saved_cursor() == (at("09:00", day=2), 1)


def test_batch_scans_source_twice(spark, folder):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = events(spark, [event(key, "09:00") for key in range(500)])
    source = FrameSource.of(df.mapInArrow(count_rows, df.schema))
    job = SyncJob(
        "main", source, KeyedTable(folder / "table", EVENTS.key), folder, batch_size=50
    )
    assert (job.run().cursor.key, rows_scanned.value) == (49, 2 * 500)


def test_batch_is_complete_when_sampled_upper_bound_is_too_low(monkeypatch, job_over):
    monkeypatch.setattr("keelsync.operators.extract._BOUNDING_PROBE", 1)
    assert collect_sorted_values(
        job_over(FIVE_EVENTS, batch_size=3).stage().rows, "event_id"
    ) == [1, 2, 3]


def test_latest_cursor_is_found_after_oldest_commit_is_deleted(folder):
    store = CursorStore(folder)
    for key in range(18):
        store.save("main", Cursor(at("09:00"), key))
        assert store.load("main", EVENTS).key == key
    Path(store.folder.path, "job-main", "0000000001.json").unlink()
    assert store.load("main", EVENTS).key == 17


def test_sync_after_mirror_clears_soft_delete_flag_on_loaded_rows(
    spark, loaded, job_over
):
    mirror_table(loaded.destination, events(spark, FIVE_EVENTS[2:]), EVENTS)
    job_over([event(2, "10:00"), event(6, "10:00")]).run()
    deleted_flags = dict(
        collect_sorted_rows(loaded.destination.read(), "event_id", "is_deleted")
    )
    assert deleted_flags == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_rollback_rewrites_only_affected_ranges_and_rejects_conflicts(
    spark, folder, job_over
):
    table = KeyedTable(folder / "table", EVENTS.key, file_rows=2)
    table.replace(events(spark, FIVE_EVENTS))
    job = job_over([event(1, "10:00", "second"), event(6, "10:00")], destination=table)
    job.cursors.save(job.name, CAUGHT_UP_CURSOR)
    original_files = set(table.read().inputFiles())
    first_log_df = materialize(change_log(table.read(), job.run().batch, EVENTS))
    later_job = job_over([event(6, "11:00", "second")], destination=table)
    later_log_df = materialize(change_log(table.read(), later_job.run().batch, EVENTS))

    with pytest.raises(DataError, match=r"the lowest keys are \[6\]"):
        roll_back(job, first_log_df, CAUGHT_UP_CURSOR)
    assert (table.read().count(), job.saved_cursor()) == (6, (at("11:00"), 6))

    roll_back(job, later_log_df, Cursor(at("10:00"), 6))
    assert collect_sorted_rows(table.read())[-1] == event(6, "10:00")
    roll_back(job, first_log_df, CAUGHT_UP_CURSOR)
    assert (collect_sorted_rows(table.read()), job.saved_cursor()) == (
        FIVE_EVENTS,
        CAUGHT_UP_CURSOR,
    )
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_catalog_destination_creates_namespace_and_inspection_is_ordered(
    spark, job_over
):
    table = CatalogTable(spark, "brand_new.events", EVENTS.key, "parquet")
    job = job_over([FIVE_EVENTS[3], FIVE_EVENTS[2]], destination=table)
    assert ensure_destination(job)
    events(spark, FIVE_EVENTS[:1]).write.insertInto(table.name)
    job.cursors.save(job.name, Cursor(at("09:05"), 1))
    assert not ensure_destination(job)
    assert [tuple(row) for row in inspect_tables(job).collect()] == [
        ("destination", 1, *FIVE_EVENTS[0], at("09:05"), 1),
        ("source", 1, *FIVE_EVENTS[2], at("09:05"), 1),
        ("source", 2, *FIVE_EVENTS[3], at("09:05"), 1),
    ]
