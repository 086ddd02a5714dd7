"""Check approximate queries against exact results computed by brute force."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from keelsync.functions.clock import timestamp_literal
from keelsync.layout import EVENTS
from keelsync.operators import key_summary, sketches
from keelsync.operators.capacity import compute_balanced_ranges
from keelsync.plans.capacity import queries as capacity
from keelsync.plans.reconciliation import queries as reconciliation
from keelsync.sources.dataset import read_table
from tests.building import FIVE_EVENTS, at, events
from tests.comparing import query, collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT landed_ts::DATE,
               list_sort(list(date_diff('microsecond', updated_ts, landed_ts) / 1e6))
        FROM event_feed WHERE updated_ts IS NOT NULL GROUP BY ALL
    """
    lags = dict(query(data_dir, sql))
    estimates = collect_sorted_rows(capacity.approx_lag_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, p) for day in sorted(lags) for p in (50, 95, 99)
    ]
    for day, percentile, count, lag in estimates:
        min_rank = bisect_left(lags[day], lag) + 1
        max_rank = bisect_right(lags[day], lag)
        tolerance = 0.002 * count + 1
        assert count == len(lags[day]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        WITH keys AS (SELECT *, landed_ts::DATE AS day FROM event_feed WHERE event_id NOTNULL)
        SELECT day, count(*), count(DISTINCT event_id),
               (SELECT count(DISTINCT event_id) FROM keys w WHERE k.day - w.day BETWEEN 0 AND 6)
        FROM keys k GROUP BY day ORDER BY day
    """
    estimates = collect_sorted_rows(capacity.approx_distinct_keys(spark, data_dir))
    for estimate, exact in zip(estimates, query(data_dir, sql), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(spark, typical_dir):
    feed_df = read_table(spark, typical_dir, "event_feed")
    sketches_df = sketches.build_daily_key_sketches(
        feed_df, "event_id", "landed_ts", "day"
    )
    estimate = sketches.estimate_distinct_keys(
        sketches_df.filter("day < '2026-03-20'")
    ).first()[0]
    exact = (
        feed_df.filter("landed_ts < '2026-03-20'")
        .agg(F.count_distinct("event_id"))
        .first()[0]
    )
    assert estimate == pytest.approx(exact, rel=0.05)


def test_backfill_ranges_are_balanced_and_cover_every_row_once(spark, data_dir):
    cursor_pairs = query(
        data_dir, "SELECT updated_ts, event_id FROM src_events ORDER BY ALL"
    )
    ranges = collect_sorted_rows(capacity.approx_backfill_ranges(spark, data_dir))
    assert [row[0] for row in ranges] == list(range(1, min(16, len(cursor_pairs)) + 1))
    cumulative_rows = 0
    for range_no, watermark, key, range_rows in ranges:
        cumulative_rows += range_rows
        assert cursor_pairs[cumulative_rows - 1] == (watermark, key)
        assert (
            abs(cumulative_rows - range_no * len(cursor_pairs) / 16)
            <= 0.005 * len(cursor_pairs) + 1
        )
    assert cumulative_rows == len(cursor_pairs)


def test_sampled_ranges_are_balanced_when_all_watermarks_tie(spark):
    total = 1_500_000
    source_df = spark.range(total).select(
        (F.col("id") * F.col("id")).alias("event_id"),
        timestamp_literal(at("09:00")).alias("updated_ts"),
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            compute_balanced_ranges(source_df, EVENTS), "range_no", "range_rows"
        )
    ]
    assert (len(sizes), sum(sizes)) == (16, total)
    assert all(abs(sum(sizes[:n]) - n * total / 16) <= 0.005 * total for n in range(16))


def test_one_range_per_row_when_fewer_rows_than_ranges(spark):
    ranges_df = compute_balanced_ranges(events(spark, FIVE_EVENTS), EVENTS)
    assert collect_sorted_rows(ranges_df, "range_no", "cursor_key", "range_rows") == [
        (n, n, 1) for n in range(1, 6)
    ]


def test_hot_keys_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    hot_keys = collect_sorted_rows(capacity.approx_hot_keys(spark, data_dir))
    column_exprs = {
        "event_feed.event_id": "event_id::TEXT",
        "src_events.client_id": "client_id::TEXT",
        "src_events.updated_ts": "strftime(updated_ts, '%Y-%m-%d %H:%M:%S.%f')",
    }
    for name, expr in column_exprs.items():
        sql = f"SELECT {expr}, count(*) FROM {name.split('.')[0]} WHERE {name} NOTNULL GROUP BY ALL"
        exact = dict(query(data_dir, sql))
        total = sum(exact.values())
        estimates = {
            value: count for column, value, count in hot_keys if column == name
        }
        assert {
            value for value, count in exact.items() if count >= 0.01 * total
        } <= estimates.keys()
        for value, count in estimates.items():
            assert exact[value] >= 0.005 * total >= abs(count - exact[value])


def test_approx_missing_keys_has_high_recall_and_no_false_positives(spark, data_dir):
    sql = "SELECT event_id, updated_ts FROM src_events ANTI JOIN dst_events USING (event_id)"
    missing = set(query(data_dir, sql))
    found = collect_sorted_rows(reconciliation.approx_missing_keys(spark, data_dir))
    assert len(set(found)) == len(found) and set(found) <= missing
    assert len(missing) - len(found) <= 0.005 * len(missing) + 1
    assert (
        collect_sorted_rows(reconciliation.approx_missing_keys(spark, data_dir))
        == found
    )


def test_bloom_filter_uses_under_three_bytes_per_key(spark):
    bloom_df = key_summary.build_bloom_filter(
        spark.range(64_000), "id", key_summary.compute_block_count(64_000)
    )
    assert bloom_df.count() * len(bloom_df.columns) * 8 < 3 * 64_000


def test_sampled_reconciliation_estimates_proportions_and_is_deterministic(
    spark, data_dir
):
    sql = """
        SELECT CASE WHEN d.payload IS NULL THEN 'missing'
                    WHEN (s.event_ts, s.payload, s.updated_ts)
                       = (d.event_ts, d.payload, d.updated_ts) THEN 'equal'
                    ELSE 'changed' END, count(*)
        FROM src_events s LEFT JOIN dst_events d USING (event_id) GROUP BY ALL
    """
    exact = dict(query(data_dir, sql))
    total = sum(exact.values())
    estimates = collect_sorted_rows(
        reconciliation.sampled_reconciliation(spark, data_dir)
    )
    assert [row[0] for row in estimates] == ["changed", "equal", "missing"]
    assert (
        collect_sorted_rows(reconciliation.sampled_reconciliation(spark, data_dir))
        == estimates
    )
    for status, sample_size, status_rows, share in estimates:
        assert abs(sample_size - 0.05 * total) <= 5 * math.sqrt(0.05 * total) + 1
        assert share == (status_rows / sample_size if sample_size else None)
        if sample_size:
            true_share = exact.get(status, 0) / total
            assert (
                abs(share - true_share)
                <= 5 * math.sqrt(true_share * (1 - true_share) / sample_size)
                + 2 / sample_size
            )
