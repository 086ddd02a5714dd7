"""Tests for checkpointing and shuffles during seeding, initial loads and table inspection."""

import re

from keelsync.jobs.setup import inspect_tables, seed
from keelsync.jobs.sync import SyncJob
from keelsync.layout import EVENTS
from keelsync.operators import merge
from keelsync.session import CHECKPOINT_SETTING, session_with
from keelsync.sources.catalog import RepointedTable
from keelsync.sources.folders import Folder
from keelsync.sources.frames import FrameSource
from keelsync.sources.staging import unheld
from tests.building import FIVE_EVENTS, event, events
from tests.comparing import collect_sorted_rows
from tests.test_query_shapes import get_explain_output


def test_snapshot_isolated_tables_are_seeded_and_inspected_without_checkpoints(
    spark, tmp_path
):
    session = spark.newSession()
    checkpoint_dir = tmp_path / "scratch"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(checkpoint_dir))
    folder = Folder(session, str(tmp_path))
    sides = ("destination", "source")
    destination, source = (
        RepointedTable(folder / side, f"steady.{side}", EVENTS.key) for side in sides
    )
    seed(source, EVENTS, events(session, FIVE_EVENTS), hold=unheld)
    job = SyncJob("main", FrameSource(source.read), destination, folder / "state")
    job.run()

    inspection_df = inspect_tables(job, hold=unheld)
    source.upsert(events(session, [event(1, "10:00", "later")]))
    assert collect_sorted_rows(inspection_df, "side", "row_no", *EVENTS.columns) == [
        (side, row_no, *row)
        for side in sides
        for row_no, row in enumerate(FIVE_EVENTS, start=1)
    ]
    assert not checkpoint_dir.exists()


def test_large_upsert_into_small_table_shuffles_only_matched_changes(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"})
    merged_df = merge.upsert(session.range(-5, 10), session.range(10_000), "id")
    assert re.search(
        r"Exchange \(\d+\)\n(.*Project.*\n)?.*HashJoin LeftSemi",
        get_explain_output(merged_df),
    )
    action_counts = collect_sorted_rows(merged_df.groupBy(merge.ACTION).count())
    assert action_counts == [("inserted", 9_990), ("kept", 5), ("updated", 10)]
