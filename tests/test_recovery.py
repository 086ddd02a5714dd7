"""Tests for totals and cursor recovery after failures, and for repointed catalog tables."""

from datetime import date
from decimal import Decimal

import pytest

from keelsync.cursor import Cursor
from keelsync.jobs.recovery import restore_cursors
from keelsync.jobs.setup import seed
from keelsync.jobs.sync import SyncJob
from keelsync.jobs.totals import DailyTotals
from keelsync.layout import EVENTS
from keelsync.session import create_local_dataframe
from keelsync.sources.catalog import RepointedTable
from keelsync.sources.dataset import SCHEMAS
from keelsync.sources.frames import FrameSource
from keelsync.sources.journal import CursorStore
from keelsync.sources.tables import KeyedTable, SnapshotTable
from tests.building import at, event, events
from tests.comparing import collect_sorted_rows


def sale_event(key: int, time_str: str, event_type: str, amount: float) -> tuple:
    return event(key, time_str, f'{{"type": "{event_type}", "amount": {amount}}}')


def test_totals_count_interrupted_load_once_after_source_changes(spark, folder):
    def make_totals(*rows: tuple) -> DailyTotals:
        source = FrameSource.of(events(spark, rows))
        table = KeyedTable(folder / "table", EVENTS.key)
        return DailyTotals(
            SyncJob("main", source, table, folder), SnapshotTable(folder / "totals")
        )

    make_totals(
        sale_event(1, "09:00", "visit", 1), sale_event(2, "09:00", "order", 0.005)
    ).run()
    make_totals(
        sale_event(1, "10:00", "order", 10), sale_event(3, "10:00", "order", 100)
    ).job.load()
    restarted = make_totals(sale_event(1, "11:00", "return", -2.5))
    restarted.run()
    assert collect_sorted_rows(restarted.refresh()) == [
        (date(2026, 1, 1), "order", 2, Decimal("100.01")),
        (date(2026, 1, 1), "return", 1, Decimal("-2.50")),
    ]


def test_restore_recovers_verified_cursors_and_rerun_preserves_existing_cursors(
    spark, folder
):
    verified = Cursor(at("08:00"), 1)
    unverified = Cursor(at("08:30"), 2)
    # Synthetic commits; two have deliberately truncated JSON.
    commits = [
        (1, "main", None, at("09:00"), verified.to_json()),
        (2, "main", at("09:20"), at("09:21"), unverified.to_json()),
        (3, "main", None, at("09:40"), "{"),
        (4, "other", None, at("09:40"), "{"),
    ]
    attempts = [
        (
            1,
            "main",
            at("09:20"),
            "load",
            1,
            at("09:20"),
            at("09:21"),
            "success",
            1,
            None,
        )
    ]
    history = (
        create_local_dataframe(spark, commits, SCHEMAS["cursor_commits"]),
        create_local_dataframe(spark, attempts, SCHEMAS["task_attempts"]),
    )
    store = CursorStore(folder)
    skipped = SnapshotTable(folder / "skipped")
    assert collect_sorted_rows(restore_cursors(*history, store, skipped)) == [
        ("main", 1, *verified, 2, "restored"),
        ("other", None, None, None, 1, "reset"),
    ]
    reasons = dict(collect_sorted_rows(skipped.read(), "commit_id", "reason"))
    assert reasons == {2: "no_check", 3: "unreadable", 4: "unreadable"}

    store.save("other", unverified)
    restore_cursors(*history, store, skipped)
    cursors = [store.load(name, EVENTS) for name in ("main", "other", "new")]
    assert cursors == [verified, unverified, Cursor()]


def test_repointed_table_is_readable_by_name_and_rejects_unsafe_identifiers(
    spark, folder
):
    table = RepointedTable(folder / "it's here", "repointed.events", EVENTS.key)
    seed(table, EVENTS, events(spark, [event(1, "09:00")]))
    seed(
        table,
        EVENTS,
        events(spark, [event(1, "10:00", "second")]),
        overwrite=["payload"],
    )
    assert collect_sorted_rows(spark.table("repointed.events")) == [
        event(1, "09:00", "second")
    ]
    with pytest.raises(ValueError, match="only letters"):
        RepointedTable(folder, "a.b; DROP TABLE c", EVENTS.key)
    with pytest.raises(ValueError, match="only letters"):
        RepointedTable(folder, "a.b", "id").create_if_absent(
            spark.range(1).toDF("id --")
        )
