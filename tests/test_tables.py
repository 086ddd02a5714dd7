import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keelsync.layout import EVENTS
from keelsync.operators import merge
from keelsync.session import create_local_dataframe, session_with
from keelsync.sources.folders import Folder
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import (
    AppendTable,
    DatedTable,
    KeyedTable,
    SnapshotTable,
    WatermarkDatedTable,
)
from tests.building import event, events
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def table(spark, folder) -> KeyedTable:
    table = KeyedTable(folder / "table", "id")
    rows = [(1, "old", "note"), (2, "old", None)]
    table.create_if_absent(
        create_local_dataframe(spark, rows, "id long, value string, note string")
    )
    return table


@pytest.fixture
def changes(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id long, value string")


def make_unwritable_changes(spark):
    """Return changes that can be joined and sorted, but contain a date too old to write."""
    ancient_date = F.when(F.col("id") == 90, F.lit("1000-01-01").cast("date"))
    return spark.range(100, numPartitions=4).withColumn("day", ancient_date)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, changes):
    written_df = table.upsert(changes((1, None), (3, "new")))
    assert collect_sorted_rows(table.read()) == [
        (1, None, "note"),
        (2, "old", None),
        (3, "new", None),
    ]
    assert collect_sorted_rows(written_df, "id", merge.ACTION) == [
        (1, "updated"),
        (3, "inserted"),
    ]


def test_upsert_is_idempotent(table, changes):
    table.upsert(changes((1, "new"), (3, "new")))
    first_result = collect_sorted_rows(table.read())
    table.upsert(changes((1, "new"), (3, "new")))
    assert collect_sorted_rows(table.read()) == first_result


def test_key_only_upsert_inserts_without_updating(spark, table):
    table.upsert(spark.range(2, 4))
    assert collect_sorted_rows(table.read()) == [
        (1, "old", "note"),
        (2, "old", None),
        (3, None, None),
    ]


def test_upsert_preserves_duplicate_keys_and_never_matches_null_keys(folder, changes):
    keyed_table = KeyedTable(folder, "id")
    keyed_table.replace(changes((1, "a"), (1, "b"), (None, "c")))
    keyed_table.upsert(changes((1, "new"), (None, "new")))
    assert collect_sorted_rows(keyed_table.read()) == [
        (None, "c"),
        (None, "new"),
        (1, "new"),
        (1, "new"),
    ]


def test_upsert_casts_changes_to_target_schema(spark, folder):
    keyed_table = KeyedTable(folder, "id")
    keyed_table.replace(
        create_local_dataframe(spark, [(1, "7")], "id int, value string")
    )
    keyed_table.upsert(create_local_dataframe(spark, [(2, 8)], "id long, value long"))
    assert keyed_table.read().dtypes == [("id", "int"), ("value", "string")]
    assert collect_sorted_rows(keyed_table.read()) == [(1, "7"), (2, "8")]


def test_upsert_rewrites_only_affected_key_ranges(spark, folder, changes):
    keyed_table = KeyedTable(folder, "id", file_rows=10)
    keyed_table.replace(changes(*((key * 37 % 100, "old") for key in range(100))))
    files_before = set(keyed_table.read().inputFiles())
    keyed_table.upsert(changes((42, "new"), (100, "new")))
    files_after = set(keyed_table.read().inputFiles())
    assert len(files_before - files_after) == 1
    assert collect_sorted_values(
        spark.read.parquet(*(files_after - files_before)), "id"
    ) == [*range(40, 50), 100]
    assert collect_sorted_values(keyed_table.read(), "id") == list(range(101))
    assert collect_sorted_values(keyed_table.read().filter("value = 'new'"), "id") == [
        42,
        100,
    ]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(table, changes):
    for key in range(3, 6):
        table.upsert(changes((key, "new")))
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        rows_before,
        1,
    )
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 4
    assert not any(
        path in file for path in unused_folders for file in table.read().inputFiles()
    )


def test_compaction_skips_full_files(folder, changes):
    keyed_table = KeyedTable(folder, "id", file_rows=10)
    keyed_table.replace(changes(*((key, "old") for key in range(30))))
    full_files = set(keyed_table.read().inputFiles())
    for key in (30, 31):
        keyed_table.upsert(changes((key, "new")))
    keyed_table.compact()
    assert len(set(keyed_table.read().inputFiles()) ^ full_files) == 1
    assert collect_sorted_values(keyed_table.read(), "id") == list(range(32))


def test_skewed_key_is_rewritten_by_multiple_tasks(spark, tmp_path):
    disabled_optimizations = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = session_with(spark, disabled_optimizations)
    skewed_table = KeyedTable(Folder(session, str(tmp_path)), "id")
    skewed_table.replace(
        session.range(4_000).select(F.least("id", F.lit(2_000)).alias("id"))
    )
    written_df = skewed_table.upsert(
        create_local_dataframe(session, [(2_000, "new")], "id long, value string")
    )
    rows_per_file = collect_sorted_values(
        written_df.groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 1_000


def test_each_operation_lists_versions_once(monkeypatch, table, changes):
    list_calls = []
    list_matches = table.folder.matches_from_last
    monkeypatch.setattr(
        table.folder,
        "matches_from_last",
        lambda pattern: list_calls.append(pattern) or list_matches(pattern),
    )
    table.upsert(changes((1, "new")))
    table.read()
    assert len(list_calls) == 2


def test_failed_write_leaves_table_unchanged(spark, table, changes):
    rows_before = collect_sorted_rows(table.read())
    strict_session = session_with(
        spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"}
    )
    with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
        KeyedTable(Folder(strict_session, table.folder.path), "id").upsert(
            make_unwritable_changes(strict_session)
        )
    assert collect_sorted_rows(table.read()) == rows_before
    table.upsert(changes((3, "new")))
    assert collect_sorted_values(table.read(), "id") == [1, 2, 3]
    assert len(table.unused_folders()) == 1


def test_write_failing_validation_is_not_committed(table, changes):
    def failing_check(written_df):
        raise ValueError(f"{written_df.count()} row is too few")

    with pytest.raises(ValueError, match="1 row is too few"):
        table.replace(changes((9, "new")), check=failing_check, remark="unpublished")
    assert collect_sorted_values(table.read(), "id") == [1, 2]
    assert "remark" not in table.notes()


def test_write_is_rejected_when_concurrent_writer_commits_first(table, changes):
    def write_concurrently(_written_df):
        KeyedTable(table.folder, "id").upsert(changes((3, "theirs")))

    with pytest.raises(FileExistsError, match="second writer"):
        table.replace(changes((9, "mine")), check=write_concurrently)
    assert collect_sorted_values(table.read(), "id") == [1, 2, 3]


def test_reads_are_snapshot_isolated(table, changes):
    snapshot_df = table.read()
    table.upsert(changes((1, "new")))
    table.replace(changes((9, "new")))
    assert collect_sorted_values(snapshot_df, "value") == ["old", "old"]


def test_create_if_absent_leaves_existing_table_unchanged(table, changes):
    assert not table.create_if_absent(changes())
    assert table.read().count() == 2


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(folder / "nothing").read()


def test_snapshot_can_be_replaced_by_query_on_itself(spark, folder):
    snapshot = SnapshotTable(folder)
    snapshot.replace(spark.range(3))
    assert collect_sorted_values(
        snapshot.replace(snapshot.read().filter("id > 0")), "id"
    ) == [1, 2]


def test_replayed_append_is_idempotent(spark, folder):
    for batch_id, batch_df in (
        ("a", spark.range(1)),
        ("b", spark.range(1, 2)),
        ("b", spark.range(1, 2)),
    ):
        AppendTable(folder).append(batch_df, batch_id)
    assert collect_sorted_values(AppendTable(folder).read(), "id") == [0, 1]


def test_append_table_compaction_preserves_rows_and_last_batch_id(spark, folder):
    append_table = AppendTable(folder)
    append_table.append(spark.range(1), "a")
    append_table.append(spark.range(1, 2), "b")
    append_table.compact()
    append_table.append(spark.range(1, 2), "b")
    append_table.append(spark.range(2, 3), "c")
    assert collect_sorted_values(append_table.read(), "id") == [0, 1, 2]
    assert len(append_table.unused_folders()) == 2


def test_replace_dates_overwrites_only_specified_partitions(spark, folder):
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    dated_table = DatedTable(folder, "day")
    dated_table.append(
        create_local_dataframe(spark, [(day1, 1), (day2, 2)], "day date, n int")
    )
    dated_table.append(create_local_dataframe(spark, [(day2, 3)], "day date, n int"))
    assert collect_sorted_rows(dated_table.read_dates([day2])) == [(day2, 2), (day2, 3)]
    dated_table.replace_dates(
        [day2], create_local_dataframe(spark, [(day2, 4)], "day date, n int")
    )
    assert collect_sorted_rows(dated_table.read()) == [(day1, 1), (day2, 4)]


def test_upsert_moves_updated_row_to_new_date_partition(spark, folder):
    dated_table = WatermarkDatedTable(folder, EVENTS)
    initial_df = events(spark, [event(key, "09:00", day=key) for key in (1, 2, 3)])
    dated_table.create_if_absent(initial_df.withColumn("note", F.lit("seen")))
    unaffected_files = {
        file for file in dated_table.read().inputFiles() if "2026-01-02" in file
    }

    dated_table.upsert(
        events(spark, [event(1, "10:00", day=3), event(4, "10:00", day=4)])
    )
    assert collect_sorted_rows(
        dated_table.read().select("event_id", F.day("updated_date"), "note")
    ) == [
        (1, 3, "seen"),
        (2, 2, "seen"),
        (3, 3, "seen"),
        (4, 4, None),
    ]
    assert unaffected_files and unaffected_files < set(dated_table.read().inputFiles())

    dated_table.upsert(events(spark, [event(5, "10:00", day=1)]))
    assert collect_sorted_values(
        dated_table.read().filter("updated_date = '2026-01-01'"), "event_id"
    ) == [5]


def test_upsert_moves_row_out_of_null_watermark_partition(spark, folder):
    dated_table = WatermarkDatedTable(folder, EVENTS)
    dated_table.create_if_absent(events(spark, [event(1, None), event(2, None)]))
    dated_table.upsert(events(spark, [event(1, "10:00")]))
    assert collect_sorted_rows(dated_table.read(), *EVENTS.columns) == [
        event(1, "10:00"),
        event(2, None),
    ]
    dated_table.upsert(events(spark, [event(2, "10:00")]))
    assert collect_sorted_rows(dated_table.read(), *EVENTS.columns) == [
        event(1, "10:00"),
        event(2, "10:00"),
    ]


def test_staging_materializes_batch_and_deletes_only_its_own_previous_batch(
    spark, folder
):
    staging = StagingArea(folder, "main")
    staging.replace(spark.range(1))
    other_job_df = StagingArea(folder, "other").replace(spark.range(2))
    staged_df = staging.replace(spark.range(3).withColumn("now", F.current_timestamp()))
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(staged_df.select("*"))
    assert (staged_df.count(), other_job_df.count(), staging.unused_folders()) == (
        3,
        2,
        [],
    )


def test_staging_supersedes_and_lists_orphaned_folders_from_another_process(
    spark, folder
):
    StagingArea(folder / "elsewhere", "main").replace(spark.range(1))
    shutil.copytree((folder / "elsewhere").path, (folder / "state").path)
    restarted = StagingArea(folder / "state", "main")
    Path(restarted.folder.path, "staged-0000000002-halfwritten").mkdir()
    orphaned_folders = sorted(map(str, Path(restarted.folder.path).iterdir()))
    assert collect_sorted_values(restarted.read(), "id") == [0]

    restarted.replace(spark.range(5, 7))
    assert collect_sorted_values(
        StagingArea(folder / "state", "main").read(), "id"
    ) == [5, 6]
    assert restarted.unused_folders() == orphaned_folders


def test_create_text_does_not_overwrite_existing_file(folder):
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"
    assert folder.glob("*") == ["note"]


def test_path_with_glob_characters_is_rejected(folder):
    with pytest.raises(ValueError, match="wildcard"):
        folder / "copy[1]"
    assert folder.for_job("copy[1]").path.endswith("job-copy%5B1%5D")
