"""Tests for scan counts in merges and setup, and edge-case parity between merge strategies."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.jobs.loads import seed_table
from keelsync.jobs.setup import inspect_tables, seed
from keelsync.jobs.sync import SyncJob
from keelsync.layout import EVENTS, Layout
from keelsync.operators import merge
from keelsync.plans.catalog import load_equivalent_sql
from keelsync.plans.sync.queries import provision_and_verify_job
from keelsync.session import create_local_dataframe, materialize, session_with
from keelsync.sources.catalog import RepointedTable
from keelsync.sources.folders import Folder
from keelsync.sources.frames import FrameSource
from keelsync.sources.tables import KeyedTable
from keelsync.sources.tables.versioned import VersionedTable
from tests.building import FIVE_EVENTS, event, events
from tests.comparing import assert_matches_sql, collect_sorted_rows

SCHEMA = "id long, value string"
LAYOUT = Layout.declare([("id", "bigint"), ("value", "text")], key="id")
# Synthetic rows with null keys, null and empty strings, and duplicate keys.
EDGE_CASE_STORED_ROWS = [
    (1, "a"),
    (1, "b"),
    (2, None),
    (3, ""),
    (4, "same"),
    (5, "kept"),
    (None, "c"),
]
EDGE_CASE_CHANGES = [(1, "a"), (2, ""), (3, None), (4, "same"), (6, None), (None, "c")]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled, so every table is treated as large."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def folder(session, tmp_path) -> Folder:
    return Folder(session, str(tmp_path))


@pytest.fixture
def numbered(session) -> Callable[[int, int, str], DataFrame]:
    def materialize_range(start: int, end: int, value: str) -> DataFrame:
        return materialize(session.range(start, end).withColumn("value", F.lit(value)))

    return materialize_range


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each table write."""
    plans, original_write = [], VersionedTable._write

    def record_write(table, state, rows, *args, **kwargs):
        plans.append(get_physical_plan(rows))
        return original_write(table, state, rows, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_write", record_write)
    return plans


def test_large_merge_scans_each_side_once(folder, numbered, written_plans):
    table = KeyedTable(folder, "id")
    table.replace(numbered(0, 1_000, "old"))
    written_df = table.upsert(numbered(900, 1_050, "new"))
    assert written_plans[-1].count("FileScan") == 2
    assert collect_sorted_rows(written_df.groupBy(merge.ACTION).count()) == [
        ("inserted", 50),
        ("updated", 100),
    ]
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 150),
        ("old", 900),
    ]


def test_merge_with_hot_key_uses_skew_tolerant_joins(folder, numbered, written_plans):
    skewed_table = KeyedTable(folder, "id", file_rows=50)
    skewed_table.replace(
        numbered(0, 1_000, "old").withColumn("id", F.least("id", F.lit(800)))
    )
    skewed_table.upsert(numbered(0, 802, "new"))
    assert "LeftOuter" in written_plans[-1] and "FullOuter" not in written_plans[-1]
    assert collect_sorted_rows(skewed_table.read().groupBy("value").count()) == [
        ("new", 1_001)
    ]


@pytest.mark.parametrize(
    "stored, changes",
    [
        (EDGE_CASE_STORED_ROWS, EDGE_CASE_CHANGES),
        (EDGE_CASE_STORED_ROWS, EDGE_CASE_CHANGES * 2),
        (EDGE_CASE_STORED_ROWS, []),
        ([], EDGE_CASE_CHANGES),
    ],
)
def test_merge_strategies_agree_on_edge_case_rows(session, stored, changes):
    input_dfs = [
        create_local_dataframe(session, rows, SCHEMA) for rows in (stored, changes)
    ]
    for only_if in (None, merge.differs(["value"])):
        skew_tolerant_df, full_outer_df = (
            merge.upsert(*input_dfs, "id", only_if=only_if, may_be_skewed=may_be_skewed)
            for may_be_skewed in (True, False)
        )
        assert (full_outer_df.schema, collect_sorted_rows(full_outer_df)) == (
            skew_tolerant_df.schema,
            collect_sorted_rows(skew_tolerant_df),
        )


def test_reseeding_does_not_rewrite_files(folder, numbered):
    table = KeyedTable(folder, "id")
    seed_df = numbered(990, 1_005, "new")
    table.replace(numbered(0, 1_000, "old"))
    assert collect_sorted_rows(seed_table(table, LAYOUT, seed_df)) == [
        (1_000, 5, 10, 1_005)
    ]
    files = set(table.read().inputFiles())
    assert collect_sorted_rows(seed_table(table, LAYOUT, seed_df)) == [
        (1_005, 0, 0, 1_005)
    ]
    assert set(table.read().inputFiles()) == files


def test_seed_report_does_not_rescan_tables(folder, numbered):
    report_df = seed_table(KeyedTable(folder, "id"), LAYOUT, numbered(0, 10, "new"))
    assert "FileScan" not in get_physical_plan(report_df)
    assert collect_sorted_rows(report_df) == [(0, 10, 0, 10)]


@pytest.mark.parametrize("hot_key", [7, None])
def test_table_reports_skew_when_one_key_has_a_fifth_of_rows(folder, numbered, hot_key):
    table = KeyedTable(folder, "id", file_rows=50)
    df = numbered(0, 1_000, "old")
    table.replace(df)
    assert table.size_and_skew() == (1_000, False)
    skewed_key = F.when(F.col("id") % 5 == 0, hot_key).otherwise(F.col("id"))
    table.replace(df.withColumn("id", skewed_key))
    assert table.size_and_skew() == (1_000, True)


@pytest.mark.parametrize(
    "stored, seeds, report",
    [
        (EDGE_CASE_STORED_ROWS, EDGE_CASE_CHANGES, (7, 2, 3, 9)),
        (EDGE_CASE_STORED_ROWS, EDGE_CASE_CHANGES * 2, (7, 4, 6, 16)),
        (EDGE_CASE_STORED_ROWS, [(1, "a")], (7, 0, 1, 7)),
        (EDGE_CASE_STORED_ROWS, [(2, None), (3, "")], (7, 0, 0, 7)),
        (EDGE_CASE_STORED_ROWS, [(None, "c")], (7, 1, 0, 8)),
        ([(1, "a"), (1, "a")], [(1, "a"), (2, None)], (2, 1, 0, 3)),
        (EDGE_CASE_STORED_ROWS, [], (7, 0, 0, 7)),
        ([], [], (0, 0, 0, 0)),
    ],
)
def test_seed_counts_and_rows_match_upsert_on_edge_cases(
    session, folder, stored, seeds, report
):
    stored, seeds = (
        create_local_dataframe(session, rows, SCHEMA) for rows in (stored, seeds)
    )
    table = KeyedTable(folder, "id")
    table.replace(stored)
    assert collect_sorted_rows(seed_table(table, LAYOUT, seeds)) == [report]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merge.upsert(stored, seeds, "id"), "id", "value"
    )


def test_seeding_unskewed_catalog_table_scans_each_side_once(
    folder, numbered, written_plans
):
    table = RepointedTable(folder, "passes.checked", "id", may_be_skewed=False)
    seed(table, LAYOUT, numbered(0, 1_000, "old"))
    seed(table, LAYOUT, numbered(900, 1_050, "new"), overwrite=["value"])
    assert written_plans[-1].count("FileScan") == 2
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 150),
        ("old", 900),
    ]


def test_catalog_table_merge_uses_skew_tolerant_joins_by_default(
    folder, numbered, written_plans
):
    table = RepointedTable(folder, "passes.unchecked", "id")
    table.create_if_absent(numbered(0, 10, "old"))
    table.upsert(numbered(5, 15, "new"))
    assert "LeftOuter" in written_plans[-1] and "FullOuter" not in written_plans[-1]


def test_provisioned_job_is_verified_without_recounting_rows(
    session, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        type(session.range(0)), "count", lambda _: pytest.fail("counted again")
    )
    listing_df = provision_and_verify_job(session, awkward_dir)
    assert_matches_sql(
        listing_df, awkward_dir, load_equivalent_sql(provision_and_verify_job)
    )


def test_incorrect_row_count_hint_does_not_affect_inspect_tables(session, folder):
    edge_case_rows = [
        event(None, "09:20"),
        event(6, None),
        event(7, "09:00", None),
        FIVE_EVENTS[0],
    ]
    destination = KeyedTable(folder / "destination", EVENTS.key)
    assert seed(destination, EVENTS, events(session, FIVE_EVENTS)) == 5
    job = SyncJob(
        "main",
        FrameSource.of(events(session, FIVE_EVENTS + edge_case_rows)),
        destination,
        folder,
    )
    expected = collect_sorted_rows(inspect_tables(job))
    for row_count in (0, 3, 1_000_000):
        assert collect_sorted_rows(inspect_tables(job, row_count=row_count)) == expected
