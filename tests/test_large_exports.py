"""Loading an export into a table that is too large to broadcast."""

import json
import re

from pyspark.sql import functions as F

from keelsync.jobs.loads import load_export
from keelsync.layout import EVENTS
from keelsync.session import create_local_dataframe, session_with
from keelsync.sources.dataset import SCHEMAS
from keelsync.sources.folders import Folder
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import KeyedTable, SnapshotTable
from tests.building import event, events
from tests.comparing import collect_sorted_rows
from tests.test_query_shapes import get_explain_output


def test_stored_rows_are_semi_joined_to_export_keys_before_aggregation(
    spark, tmp_path, monkeypatch
):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    folder = Folder(session, str(tmp_path))
    keys = F.sequence("event_id", F.lit(19_999))
    table = KeyedTable(folder / "table", EVENTS.key)
    table.replace(
        events(session, [event(0, "09:00")]).withColumn("event_id", F.explode(keys))
    )
    plans = []
    original_in_key_ranges = table._in_key_ranges
    monkeypatch.setattr(
        table,
        "_in_key_ranges",
        lambda df: plans.append(get_explain_output(df)) or original_in_key_ranges(df),
    )

    record = {"event_ts": "2026-01-02", "payload": "new", "updated_ts": "2026-01-02"}
    lines = [
        (key, "a.jsonl", json.dumps(record | {"event_id": key})) for key in (7, 20_000)
    ]
    export_df = create_local_dataframe(session, lines, SCHEMAS["export_lines"])
    load_export(
        export_df,
        table,
        EVENTS,
        StagingArea(folder),
        SnapshotTable(folder / "quarantine"),
    )
    assert re.search(r"HashAggregate \(\d+\)\n.*ShuffledHashJoin LeftSemi", plans[0])
    assert collect_sorted_rows(table.read().filter("payload = 'new'"), "event_id") == [
        (7,),
        (20_000,),
    ]
    assert table.read().count() == 20_001
