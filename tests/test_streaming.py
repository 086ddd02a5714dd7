"""Tests for restarts, micro-batch replay and late data. `test_plans` streams full tables."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keelsync.cursor import Cursor
from keelsync.functions.predicates import is_after
from keelsync.layout import EVENTS
from keelsync.session import create_local_dataframe, session_with
from keelsync.sources.dataset import SCHEMAS, read_table
from keelsync.sources.journal import CursorStore, RunLog
from keelsync.sources.landing import ExportLandingZone, Landing
from keelsync.sources.tables import AppendTable, DatedTable, KeyedTable, SnapshotTable
from keelsync.streaming import monitors, replication
from keelsync.streaming.runner import StreamJob
from keelsync.streaming.scores import LiveSplit
from tests.building import FIVE_EVENTS, at, clients, event, events, feed
from tests.comparing import collect_sorted_rows, collect_sorted_values


def drain_with_a_crash(job: StreamJob) -> None:
    """Crash after a micro-batch is applied but before it is committed, then restart."""

    def apply_and_crash(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, apply=apply_and_crash).drain()
    job.drain()


def corrupt_partition(folder, day: str) -> None:
    """Corrupt the Parquet files in a date partition so that any read of them fails."""
    files = list(Path(folder.path).rglob(f"*={day}/*.parquet"))
    assert files
    for file in files:
        file.write_text("not parquet")


def make_landing_zone(folder, name: str) -> Landing:
    return Landing(folder / name, SCHEMAS[name])


def tries(spark, *rows, day: int = 1):
    """Build task attempts for one job run from (attempt_id, task_name, time_str, outcome) rows."""
    full_rows = [
        (
            attempt_id,
            "main",
            at("09:00"),
            task_name,
            1,
            at(time_str, day),
            at(time_str, day),
            outcome,
            None,
            None,
        )
        for attempt_id, task_name, time_str, outcome in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMAS["task_attempts"])


def make_commit_df(spark, time_str: str, day: int = 1):
    return create_local_dataframe(
        spark,
        [(1, "main", at("09:00"), at(time_str, day), None)],
        SCHEMAS["cursor_commits"],
    )


def test_batch_id_is_stable_after_crash_and_unique_across_streams(spark, folder):
    landing = Landing(folder / "landing", EVENTS.schema)
    batch_ids = []
    landing.land(events(spark, FIVE_EVENTS))
    job = StreamJob(
        landing.stream(),
        lambda _, batch_id: batch_ids.append(batch_id),
        folder / "first",
    )
    drain_with_a_crash(job)
    replace(job, checkpoint=folder / "second").drain()
    crashed_id, replayed_id, other_stream_id = batch_ids
    assert crashed_id == replayed_id != other_stream_id


def test_stream_handles_watermark_tie_split_across_micro_batches(spark, folder):
    landing = Landing(folder / "landing", EVENTS.schema, max_bytes_per_batch=1)
    updated_row = event(4, "09:50", "second")
    for rows in (FIVE_EVENTS[:3], [*FIVE_EVENTS[3:], updated_row], [event(9, "09:00")]):
        landing.land(events(spark, rows).coalesce(1))
    table = KeyedTable(folder / "table", EVENTS.key)
    drain_with_a_crash(
        replication.follow_source("main", landing.stream(), table, EVENTS, folder)
    )
    assert collect_sorted_rows(table.read()) == [
        *FIVE_EVENTS[:3],
        updated_row,
        FIVE_EVENTS[4],
    ]
    assert CursorStore(folder).load("main", EVENTS) == (at("09:50"), 4)


@pytest.mark.parametrize(("bytes_per_batch", "loads"), [(1, 4), (None, 2)])
def test_unordered_source_streams_all_new_rows_regardless_of_batch_boundaries(
    spark, folder, bytes_per_batch, loads
):
    rows = [event(key, f"09:0{key * 5 % 3}") for key in range(12)]
    events(spark, rows).repartition(4).write.parquet((folder / "source").path)
    source_df = spark.read.parquet((folder / "source").path)
    landing = Landing(folder / "landing", EVENTS.schema, bytes_per_batch)
    table = KeyedTable(folder / "table", EVENTS.key)
    CursorStore(folder).save("main", Cursor(at("09:00"), 3))

    # The restart and every file boundary fall between rows with the same watermark.
    after_restart = is_after(Cursor(at("09:01"), 5), EVENTS)
    for delivery_df in (
        source_df.filter(~after_restart),
        source_df.filter(after_restart),
    ):
        landing.land_in_order(delivery_df, [EVENTS.watermark, EVENTS.key], file_rows=3)
        replication.follow_source(
            "main", landing.stream(), table, EVENTS, folder
        ).drain()

    assert collect_sorted_rows(table.read()) == [
        row for row in rows if row[0] not in (0, 3)
    ]
    assert CursorStore(folder).load("main", EVENTS) == (at("09:02"), 10)
    load_log_df = RunLog(folder).history().filter("task_name = 'load'")
    assert collect_sorted_values(load_log_df, "skipped_rows") == [0] * (loads - 1) + [2]


def test_failed_quality_check_stops_stream_until_table_is_repaired(spark, folder):
    landing = Landing(folder / "landing", EVENTS.schema)
    landing.land(events(spark, FIVE_EVENTS))
    table = KeyedTable(folder / "table", EVENTS.key)
    table.replace(events(spark, [event(0, "08:00")] * 2))
    job = replication.follow_source("main", landing.stream(), table, EVENTS, folder)
    with pytest.raises(StreamingQueryException, match="are repeated"):
        job.drain()
    assert CursorStore(folder).load("main", EVENTS) == Cursor()

    table.replace(table.read().distinct())
    job.drain()
    assert CursorStore(folder).load("main", EVENTS) == (at("09:40"), 5)


def test_polling_stream_ingests_new_files_while_running(spark, folder):
    landing = Landing(folder / "landing", EVENTS.schema)
    table = KeyedTable(folder / "table", EVENTS.key)
    job = replication.follow_source("main", landing.stream(), table, EVENTS, folder)
    query = job.poll(timedelta(milliseconds=100))
    try:
        landing.land(events(spark, FIVE_EVENTS).coalesce(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read()) == FIVE_EVENTS


def test_stale_record_does_not_overwrite_newer_record(spark, folder):
    landing = make_landing_zone(folder, "event_feed")
    table = KeyedTable(folder / "table", EVENTS.key)
    quarantine = AppendTable(folder / "rest")
    order_cols = ["updated_ts", "delivery_id"]
    job = replication.follow_feed(
        landing.stream(), table, EVENTS, order_cols, quarantine, folder
    )
    landing.land(
        feed(
            spark, {5: event(1, "10:00"), 6: event(2, "10:00"), 7: event(None, "10:00")}
        )
    )
    drain_with_a_crash(job)
    landing.land(
        feed(spark, {9: event(1, "09:00"), 4: event(1, "10:00"), 8: event(2, "10:00")})
    )
    job.drain()
    assert collect_sorted_rows(table.read(), "event_id", "delivery_id") == [
        (1, 5),
        (2, 8),
    ]
    assert collect_sorted_values(quarantine.read(), "delivery_id") == [7]


def test_export_lines_are_stored_exactly_once_after_crash(spark, folder, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    landing = ExportLandingZone(folder / "files")
    table = AppendTable(folder / "table")
    quarantine = AppendTable(folder / "rest")
    landing.land(lines_df)
    job = replication.validate_exports(
        landing.stream(), table, EVENTS, quarantine, folder
    )
    drain_with_a_crash(job)
    stored_df = table.read().unionByName(quarantine.read(), allowMissingColumns=True)
    assert collect_sorted_values(stored_df, "line_id") == collect_sorted_values(
        lines_df, "line_id"
    )
    assert quarantine.read().select(*lines_df.columns).subtract(lines_df).isEmpty()


def test_plain_jsonl_files_are_stored_exactly_once_after_restart(spark, folder):
    landing = ExportLandingZone(folder / "files")
    table = AppendTable(folder / "table")
    quarantine = AppendTable(folder / "rest")
    job = replication.validate_exports(
        landing.stream(), table, EVENTS, quarantine, folder
    )
    # Synthetic exports. The invalid lines are truncated, tab-separated or exceed parser limits.
    template = '{"event_id": %d, "event_ts": "2026-01-01", "payload": %s, "updated_ts": "2026-01-01"}'
    deeply_nested = "[" * 1_100 + "]" * 1_100
    long_field_name = '{"%s": 1}' % ("n" * 60_000)
    invalid_lines = [
        '{"event_id":',
        "",
        "7\tx\t{}",
        template % (3, deeply_nested),
        template % (4, long_field_name),
    ]
    Path(landing.folder.path, "a.jsonl").write_text(
        "\n".join([template % (1, '"text"'), *invalid_lines])
    )
    drain_with_a_crash(job)
    Path(landing.folder.path, "b.jsonl").write_text(template % (2, '{"a": 1, "a": 2}'))
    replication.validate_exports(
        landing.stream(), table, EVENTS, quarantine, folder
    ).drain()

    stored_rows = collect_sorted_rows(table.read(), "file_name", "event_id", "payload")
    assert [(Path(name).name, *rest) for name, *rest in stored_rows] == [
        ("a.jsonl", 1, "text"),
        ("b.jsonl", 2, '{"a":1,"a":2}'),
    ]
    assert collect_sorted_rows(quarantine.read(), "line_text", "verdict") == [
        (line, "not_object") for line in sorted(invalid_lines)
    ]


def test_redeliveries_are_deduplicated_across_restarts(spark, folder):
    landing = make_landing_zone(folder, "event_feed")
    table = DatedTable(folder / "table", "day")
    job = replication.drop_redeliveries(landing.stream(), table, EVENTS, folder)
    null_payload_row = event(1, "09:00", None)
    updated_row = event(1, "09:00")
    later_row = event(2, "09:00", day=30)
    landing.land(feed(spark, {1: null_payload_row, 2: null_payload_row, 3: later_row}))
    job.drain()
    landing.land(feed(spark, {4: null_payload_row, 5: updated_row, 6: event(3, None)}))
    drain_with_a_crash(job)
    assert collect_sorted_rows(table.read(), *EVENTS.columns) == [
        null_payload_row,
        updated_row,
        later_row,
    ]


def test_redelivery_lookup_reads_only_matching_date_partitions(spark, folder):
    landing = make_landing_zone(folder, "event_feed")
    table = DatedTable(folder / "table", "day")
    job = replication.drop_redeliveries(landing.stream(), table, EVENTS, folder)
    first, middle, last = (event(day, "09:00", day=day) for day in (1, 15, 30))
    landing.land(feed(spark, {1: first, 2: middle}))
    job.drain()
    corrupt_partition(table.folder, "2026-01-15")
    landing.land(feed(spark, {3: first, 4: last}))
    job.drain()
    assert collect_sorted_values(
        table.read_dates(["2026-01-01", "2026-01-30"]), "event_id"
    ) == [1, 30]


def test_child_session_inherits_config_without_modifying_parent(spark):
    parent = session_with(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    child = session_with(parent, {"spark.sql.shuffle.partitions": "2"})
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (child, parent)
    ] == ["2", "8"]


def test_metrics_include_late_records_without_double_counting(spark, folder):
    landing = make_landing_zone(folder, "event_feed")
    table = KeyedTable(folder / "table", "window_start")
    job = monitors.track_feed(landing.stream(), table, EVENTS, folder)
    landing.land(feed(spark, {1: event(1, "09:00")}, landed="09:19:59"))
    landing.land(feed(spark, {2: event(1, "09:00")}, landed="23:00"))
    job.drain()
    landing.land(feed(spark, {3: event(1, None)}, landed="09:00"))
    drain_with_a_crash(job)
    assert collect_sorted_rows(table.read()) == [
        (at("09:00"), 2, 1, 0, 1_199.0, at("09:00")),
        (at("23:00"), 1, 0, 1, 50_400.0, at("09:00")),
    ]


def test_late_commit_clears_only_earlier_failures(spark, folder):
    landing = make_landing_zone(folder, "task_attempts")
    health = SnapshotTable(folder / "health")
    job = monitors.track_health(landing.stream(), health, folder)
    landing.land(tries(spark, *((n, "load", f"09:0{n}", "failed") for n in (1, 2, 3))))
    drain_with_a_crash(job)
    assert collect_sorted_rows(health.read()) == [("main", at("09:03"), None, 3, True)]
    landing.land(tries(spark, (4, "save", "09:02", "success")))
    job.drain()
    assert collect_sorted_rows(health.read()) == [
        ("main", at("09:03"), at("09:02"), 1, False)
    ]


def test_overdue_load_is_reported_once_while_streams_continue(spark, folder):
    loads = make_landing_zone(folder, "task_attempts")
    commits = make_landing_zone(folder, "cursor_commits")
    alerts = DatedTable(folder / "alerts", "day")
    monitor = monitors.CommitMonitor(
        loads.stream(), commits.stream(), alerts, folder, lateness=timedelta(hours=1)
    )
    commits.land(make_commit_df(spark, "09:30"))
    monitor.job.drain()
    load_times = {1: "09:10", 2: "09:09:59.999999", 3: "11:01"}
    loads.land(
        tries(
            spark,
            *((n, "load", time_str, "success") for n, time_str in load_times.items()),
        )
    )
    commits.land(make_commit_df(spark, "11:00"))
    drain_with_a_crash(monitor.job)
    assert collect_sorted_values(alerts.read(), "attempt_id") == [2]
    monitor.close()
    monitor.close()
    assert collect_sorted_values(alerts.read(), "attempt_id") == [2, 3]


def test_late_records_match_across_midnight_without_reading_other_partitions(
    spark, folder
):
    loads = make_landing_zone(folder, "task_attempts")
    commits = make_landing_zone(folder, "cursor_commits")
    alerts = DatedTable(folder / "alerts", "day")
    monitor = monitors.CommitMonitor(loads.stream(), commits.stream(), alerts, folder)
    for day in (1, 20):
        loads.land(tries(spark, (day, "load", "23:55", "success"), day=day))
    commits.land(
        make_commit_df(spark, "09:00", day=10).union(
            make_commit_df(spark, "00:05", day=26)
        )
    )
    monitor.job.drain()
    corrupt_partition(folder / "commits", "2026-01-10")
    pending_loads = DatedTable(folder / "waiting_loads", "day")
    oldest_files = pending_loads.read_dates(["2026-01-01"]).inputFiles()

    loads.land(tries(spark, (25, "load", "23:55", "success"), day=25))
    commits.land(make_commit_df(spark, "00:05", day=21))
    monitor.job.drain()
    assert pending_loads.read().inputFiles() == oldest_files
    monitor.close()
    assert collect_sorted_values(alerts.read(), "attempt_id") == [1]


def test_split_uses_latest_score_by_event_time_not_arrival_order(spark, folder):
    def make_rescores_df(*rows):
        full_rows = [
            (n, key, Decimal(score), "UTC", at(time_str))
            for n, key, score, time_str in rows
        ]
        return create_local_dataframe(spark, full_rows, SCHEMAS["client_rescores"])

    landing = make_landing_zone(folder, "client_rescores")
    live_split = LiveSplit(folder / "live")
    job = live_split.follow(clients(spark, {1: "50", 2: "40"}), landing.stream())
    live_split.publish()
    assert collect_sorted_rows(live_split.split.read(), "client_id", "split_id") == [
        (1, 1),
        (2, 2),
    ]
    landing.land(make_rescores_df((1, 2, "60", "10:00"), (2, None, "60", "10:00")))
    job.drain()
    landing.land(make_rescores_df((3, 2, "10", "09:00")))
    job.drain()
    assert collect_sorted_rows(live_split.split.read(), "client_id", "split_id") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_values(live_split.quarantine.read(), "rescore_id") == [2]
