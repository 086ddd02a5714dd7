"""Tests for non-incremental loads and destination table maintenance."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keelsync.errors import DataError
from keelsync.jobs import loads, maintenance
from keelsync.jobs.maintenance import Migration
from keelsync.layout import EVENTS
from keelsync.operators import history
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS, read_table
from keelsync.sources.exports import read_plain_files
from keelsync.sources.landing import ExportLandingZone
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.building import FIVE_EVENTS, at, event, events, feed
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def table(spark, folder) -> KeyedTable:
    table = KeyedTable(folder / "table", EVENTS.key)
    table.replace(events(spark, FIVE_EVENTS))
    return table


def export_line(key: int, time_of_day: str, payload: str) -> str:
    return json.dumps(
        dict(zip(EVENTS.columns, event(key, time_of_day, payload), strict=True)),
        default=str,
    )


def test_seed_creates_missing_table(spark, folder):
    new_table = KeyedTable(folder, EVENTS.key)
    assert collect_sorted_rows(
        loads.seed_table(new_table, EVENTS, events(spark, FIVE_EVENTS))
    ) == [(0, 5, 0, 5)]
    older_df = events(spark, [FIVE_EVENTS[0], event(5, "08:00")])
    assert collect_sorted_rows(loads.seed_table(new_table, EVENTS, older_df)) == [
        (5, 0, 1, 5)
    ]


def test_batches_are_applied_or_rejected_atomically_and_logged(spark, folder, table):
    batches = {
        1: [event(1, "11:00", "one"), event(6, "11:00", "one")],
        2: [event(1, "07:00", "two")],
        3: [event(1, "12:00", "three"), event(7, "12:00", None)],
        4: [event(1, "12:00", "four"), event(8, "12:00"), event(8, "12:00")],
    }
    records = [
        (0, batch_id, at("12:00"), *row)
        for batch_id, rows in batches.items()
        for row in rows
    ]
    log = AppendTable(folder / "log")
    feed_df = create_local_dataframe(spark, records, SCHEMAS["event_feed"])
    loads.load_batches(feed_df, table, EVENTS, StagingArea(folder), log)
    assert collect_sorted_rows(log.read()) == [
        (1, 2, False, None),
        (2, 1, False, None),
        (3, 2, True, "not_null"),
        (4, 3, True, "primary_key"),
    ]
    written_df = table.read().filter("last_batch_id IS NOT NULL")
    assert collect_sorted_rows(written_df, "event_id", "payload") == [
        (1, "two"),
        (6, "one"),
    ]


def test_only_strictly_newer_records_are_upserted(spark, folder, table):
    records = [
        event(1, "09:06", "new"),
        event(2, "09:15", "new"),
        event(3, "11:00", None),
    ]
    quarantine = AppendTable(folder / "quarantine")
    order_by = ["updated_ts", "delivery_id"]
    loads.upsert_if_newer(
        feed(spark, dict(enumerate(records))), table, EVENTS, order_by, quarantine
    )
    assert collect_sorted_rows(table.read()) == [records[0], *FIVE_EVENTS[1:]]
    assert collect_sorted_rows(quarantine.read(), *EVENTS.columns) == [records[2]]


def test_load_export_is_idempotent(folder, table):
    export_dir = Path(folder.path, "exports")
    export_dir.mkdir()
    # Synthetic exports; line 2 of the first file is deliberately truncated.
    (export_dir / "a.jsonl").write_text(
        f'{export_line(1, "07:00", "earlier")}\n{{"event_id":\n\n'
    )
    (export_dir / "b.jsonl").write_text(export_line(1, "07:00", "later"))
    quarantine = SnapshotTable(folder / "quarantine")
    for _ in range(2):
        lines_df = read_plain_files(folder.spark, f"{export_dir}/*.jsonl")
        loads.load_export(lines_df, table, EVENTS, StagingArea(folder), quarantine)
        assert collect_sorted_rows(table.read())[:2] == [
            (*event(1, "07:00", "later"), 4),
            (*FIVE_EVENTS[1], None),
        ]
        assert [
            (Path(name).name, *rest)
            for name, *rest in collect_sorted_rows(quarantine.read())
        ] == [
            ("a.jsonl", 2, '{"event_id":', "not_object"),
            ("a.jsonl", 3, "", "not_object"),
        ]


def test_landing_zone_round_trips_raw_lines(spark, folder, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    landing_zone = ExportLandingZone(folder)
    landing_zone.land(lines_df)
    assert collect_sorted_rows(landing_zone.read()) == collect_sorted_rows(lines_df)


def test_repair_accounts_for_every_row_and_rerun_drops_nothing(
    spark, folder, awkward_dir
):
    corrupt_df = read_table(spark, awkward_dir, "replica_events")
    repaired = KeyedTable(folder / "table", EVENTS.key)
    quarantine = AppendTable(folder / "rest")
    maintenance.repair_table(corrupt_df, repaired, EVENTS, quarantine, ["loaded_ts"])
    valid_rows = collect_sorted_rows(repaired.read(), *corrupt_df.columns)
    quarantined_df = quarantine.read()
    exploded_df = quarantined_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    restored_df = exploded_df.unionByName(repaired.read(), allowMissingColumns=True)
    assert collect_sorted_rows(restored_df, *corrupt_df.columns) == collect_sorted_rows(
        corrupt_df
    )
    assert set(collect_sorted_values(quarantined_df, "reason")) == {
        "incomplete",
        "superseded",
    }

    maintenance.repair_table(
        repaired.read(), repaired, EVENTS, quarantine, ["loaded_ts"]
    )
    assert collect_sorted_rows(repaired.read()) == [(*row, 0) for row in valid_rows]
    assert quarantine.read().count() == quarantined_df.count()


def test_mirror_clears_soft_delete_when_row_reappears(spark, table):
    maintenance.mirror_table(table, events(spark, FIVE_EVENTS[2:]), EVENTS)
    maintenance.mirror_table(table, events(spark, FIVE_EVENTS[1:]), EVENTS)
    assert collect_sorted_rows(table.read(), "event_id", "is_deleted", "action")[
        :3
    ] == [
        (1, True, "deleted"),
        (2, False, "updated"),
        (3, False, "unchanged"),
    ]


def test_mirror_is_not_published_on_row_count_mismatch(spark, table):
    table.replace(events(spark, FIVE_EVENTS * 2))
    with pytest.raises(DataError, match="10 rows are unmarked, but the source has 5"):
        maintenance.mirror_table(table, events(spark, FIVE_EVENTS), EVENTS)
    assert table.read().columns == EVENTS.columns


def test_each_migration_is_applied_once_and_in_order(spark, table):
    add_size = Migration(2, lambda df: df.withColumn("size", F.lit(5)))
    double_size = Migration(3, lambda df: df.withColumn("size", F.col("size") * 2))
    assert maintenance.migrate_table(table, [double_size, add_size]) == [2, 3]
    table.upsert(events(spark, [event(5, "10:00"), event(6, "10:00")]))
    folders = table.folder.glob("*")
    assert maintenance.migrate_table(table, [add_size, double_size]) == []
    assert (maintenance.schema_version(table), table.folder.glob("*")) == (3, folders)
    assert collect_sorted_values(table.read(), "size") == [None, 10, 10, 10, 10, 10]


def test_resync_upserts_changed_and_missing_rows_without_deleting(spark, table):
    changed_row = (*FIVE_EVENTS[2][:2], "edited", FIVE_EVENTS[2][3])
    missing_row = event(9, "07:00")
    source_df = events(
        spark, [*FIVE_EVENTS[:2], changed_row, FIVE_EVENTS[3], missing_row]
    )
    written_df = maintenance.resync_mismatched_ranges(table, source_df, EVENTS, width=2)
    assert collect_sorted_rows(written_df) == [
        (*changed_row, "updated"),
        (*missing_row, "inserted"),
    ]
    assert collect_sorted_rows(table.read()) == [
        *FIVE_EVENTS[:2],
        changed_row,
        *FIVE_EVENTS[3:],
        missing_row,
    ]


def test_snapshot_as_of_returns_versions_valid_at_timestamp(spark):
    records = [
        event(1, "09:00"),
        event(1, "10:00", "second"),
        event(2, "09:30"),
        event(2, "09:45"),
    ]
    feed_df = feed(spark, dict(enumerate(records)))
    versions_df = history.build_version_history(feed_df, EVENTS, ["delivery_id"])
    snapshots = {
        as_of: collect_sorted_rows(
            history.get_snapshot_as_of(versions_df, at(as_of)),
            "event_id",
            "payload",
            "version_no",
        )
        for as_of in ("08:59:59.999999", "09:00", "10:00")
    }
    assert snapshots == {
        "08:59:59.999999": [],
        "09:00": [(1, "first", 1)],
        "10:00": [(1, "second", 2), (2, "first", 1)],
    }
