"""Tests that each plan matches its equivalent SQL on typical, edge-case and empty tables."""

import inspect
import re
from datetime import datetime
from functools import partial

import pytest

from keelsync.plans.catalog import discover_plans, load_equivalent_sql
from keelsync.session import run_concurrently
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, query

PLANS = discover_plans()
PLANS_WITH_EQUIVALENT_SQL = sorted(
    name for name, plan in PLANS.items() if load_equivalent_sql(plan)
)


def assert_plan_matches(spark, name, data_dir):
    try:
        assert_matches_sql(
            PLANS[name](spark, data_dir), data_dir, load_equivalent_sql(PLANS[name])
        )
    except Exception as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", PLANS_WITH_EQUIVALENT_SQL)
def test_plan_matches_equivalent_sql(spark, typical_dir, awkward_dir, empty_dir, name):
    check = partial(assert_plan_matches, spark, name)
    run_concurrently(spark, check, [typical_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize(
    "name", ["sync_until_caught_up", "batch_plan", "schedule_capacity"]
)
def test_plan_handles_multi_batch_backlog(spark, large_dir, name):
    assert_plan_matches(spark, name, large_dir)


@pytest.mark.parametrize(
    "name", ["incremental_sync_run", "filter_after_watermark", "reconcile_rows"]
)
def test_job_without_saved_cursor_starts_from_beginning(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=2) | {"sync_cursors": []}
    assert_plan_matches(spark, name, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    "name", ["partitioned_upsert", "stream_drop_redeliveries", "alert_missed_slots"]
)
def test_plan_handles_extreme_timestamps(spark, tmp_path, name):
    days = [datetime(1, 1, 3), datetime(9999, 12, 29), datetime(1582, 10, 10)]
    assert_plan_matches(
        spark,
        name,
        write_tables(tmp_path, generate_edge_case_tables(seed=3, days=days)),
    )


@pytest.mark.parametrize(
    "name", ["client_split", "ordered_readback", "duplicate_key_sample"]
)
def test_sorted_plan_returns_rows_in_order(spark, typical_dir, name):
    rows = [tuple(row) for row in PLANS[name](spark, typical_dir).collect()]
    assert rows == query(typical_dir, load_equivalent_sql(PLANS[name]))
