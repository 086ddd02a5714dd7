"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest

from keelsync.layout import EVENTS
from keelsync.operators import merge
from keelsync.plans.catalog import discover_plans
from keelsync.session import CHECKPOINT_SETTING, materialize, session_with
from keelsync.sources.folders import Folder
from keelsync.sources.tables import KeyedTable
from tests.building import FIVE_EVENTS, event, events
from tests.comparing import collect_sorted_rows


def get_explain_output(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def extract_shuffles(plan: str) -> list[str]:
    """Return the input columns and partitioning of each shuffle in the plan."""
    return re.findall(r"\) Exchange\n(Input .*\nArguments: .*)", plan)


def extract_scanned_columns(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.fixture
def plan_of(spark, typical_dir):
    return lambda name: get_explain_output(discover_plans()[name](spark, typical_dir))


def test_cursor_and_batch_end_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("batch_row_count"))
    assert (
        "GreaterThanOrEqual(updated_ts" in pushed_filters
        and "LessThanOrEqual(event_id" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["initial_batch", "filter_after_watermark", "row_load_lineage"]
)
def test_plan_has_no_shuffle(plan_of, name):
    assert extract_shuffles(plan_of(name)) == []


@pytest.mark.parametrize(
    "name",
    [
        "quality_gate",
        "key_gaps",
        "freshness_per_job",
        "reconcile_daily_counts",
        "max_cursor",
    ],
)
def test_plan_prunes_payload_column(plan_of, name):
    columns = extract_scanned_columns(plan_of(name))
    assert "event_id" in columns and "payload" not in columns


@pytest.mark.parametrize(
    "name", ["reconcile_rows", "reconcile_key_ranges", "split_outcomes"]
)
def test_plan_does_not_shuffle_payload_column(plan_of, name):
    plan = plan_of(name)
    scanned_payloads = set(
        re.findall(r"\) Scan parquet.*\nOutput .*?(payload#\d+)", plan)
    )
    shuffled_columns = set(re.findall(r"\w+#\d+", " ".join(extract_shuffles(plan))))
    assert (
        scanned_payloads
        and shuffled_columns
        and scanned_payloads.isdisjoint(shuffled_columns)
    )


def test_ordered_readback_shuffles_rows_once(plan_of):
    assert (
        sum(
            "payload" in shuffle
            for shuffle in extract_shuffles(plan_of("ordered_readback"))
        )
        == 1
    )


@pytest.mark.parametrize("name", ["client_split", "split_balance", "key_gaps"])
def test_only_slice_totals_are_shuffled_to_single_partition(plan_of, name):
    (single_partition_shuffle,) = [
        shuffle
        for shuffle in extract_shuffles(plan_of(name))
        if "SinglePartition" in shuffle
    ]
    assert (
        "_slice" in single_partition_shuffle and "_id#" not in single_partition_shuffle
    )


@pytest.mark.parametrize(
    "name",
    [
        "next_batch",
        "freshness_per_job",
        "key_gaps",
        "late_arrival_audit",
        "ungated_commits",
        "split_zone_balance",
        "alert_stale_watermarks",
        "payload_schema_drift",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas", plan_of(name)
    )


def test_payload_is_parsed_once(plan_of):
    assert plan_of("split_outcomes").count("from_json") == 1


def test_keyed_table_read_is_plain_scan_after_multiple_upserts(spark, tmp_path):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(Folder(session, str(tmp_path)), EVENTS.key, file_rows=2)
    table.replace(events(session, FIVE_EVENTS))
    for key in (1, 6):
        table.upsert(events(session, [event(key, "10:00")]))
    assert not re.search("Exchange|Join|Union", get_explain_output(table.read()))


def test_next_batch_range_filters_are_pushed_down_to_payload_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*payload", plan_of("next_batch")
    )
    assert (
        "GreaterThanOrEqual(updated_ts" in pushed_filters
        and "LessThanOrEqual(event_id" in pushed_filters
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_merge_into_large_table_aggregates_only_matched_keys(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merged_df = merge.upsert(session.range(10_000), session.range(9_990, 10_005), "id")
    assert re.search(
        r"HashAggregate \(\d+\)\n.*ShuffledHashJoin LeftSemi",
        get_explain_output(merged_df),
    )
    action_counts = collect_sorted_rows(merged_df.groupBy(merge.ACTION).count())
    assert action_counts == [("inserted", 5), ("kept", 9_990), ("updated", 10)]
