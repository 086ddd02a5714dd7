"""Check pagination and backlog with small batches against plain Python reference results."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from keelsync.layout import EVENTS
from keelsync.operators import capacity, feed_audit
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS
from tests.building import at, event, events, feed
from tests.comparing import collect_sorted_rows

CLOCK_TIMES = [*["09:00"] * 5, "09:19:59.999999", "09:20", "10:05", "23:59"]
ROWS = [
    event(key, clock_time)
    for key, clock_time in enumerate(random.Random(0).choices(CLOCK_TIMES, k=200))
]
SORTED_CURSOR_PAIRS = sorted((row[3], row[0]) for row in ROWS)
POLL_INTERVAL = timedelta(minutes=20)


@pytest.mark.parametrize("size", [1, 7, 60])
def test_next_batch_starts_after_each_job_cursor(spark, size):
    offsets = [0, 24, 25, 25, 98, 198, 199]
    cursors = [
        (f"job {job_no}", *SORTED_CURSOR_PAIRS[offset])
        for job_no, offset in enumerate(offsets)
    ]
    cursors_df = create_local_dataframe(spark, cursors, SCHEMAS["sync_cursors"])
    batches_df = capacity.get_next_batches(
        events(spark, ROWS), EVENTS, cursors_df, size
    )
    assert collect_sorted_rows(
        batches_df, "job_name", "row_no", "updated_ts", "event_id"
    ) == [
        (f"job {job_no}", row_no, *pair)
        for job_no, offset in enumerate(offsets)
        for row_no, pair in enumerate(SORTED_CURSOR_PAIRS[offset + 1 :][:size], start=1)
    ]


@pytest.mark.parametrize("size", [1, 7, 200])
def test_watermark_ties_are_counted_across_batches(spark, size):
    expected, prev_cursor = [], (None, None)
    for batch_no, start in enumerate(range(0, len(SORTED_CURSOR_PAIRS), size), start=1):
        batch, remaining = (
            SORTED_CURSOR_PAIRS[start : start + size],
            SORTED_CURSOR_PAIRS[start + size :],
        )
        tie_count = sum(watermark == batch[-1][0] for watermark, _ in remaining)
        expected.append((batch_no, len(batch), *prev_cursor, *batch[-1], tie_count))
        prev_cursor = batch[-1]
    assert (
        collect_sorted_rows(capacity.plan_batches(events(spark, ROWS), EVENTS, size))
        == expected
    )


@pytest.mark.parametrize(("copies", "size"), [(1, 7), (1, 500), (30, 1)])
def test_backlog_matches_polling_simulation(spark, copies, size):
    midnight = at("00:00")
    arrivals = Counter(
        (row[3] - midnight) // POLL_INTERVAL + 1 for row in ROWS * copies
    )
    expected, backlog, poll = [], 0, 0
    while backlog or poll <= max(arrivals):
        loaded = min(size, backlog + arrivals[poll])
        backlog += arrivals[poll] - loaded
        if loaded:
            expected.append(
                (midnight + poll * POLL_INTERVAL, arrivals[poll], loaded, backlog)
            )
        poll += 1
    assert (
        collect_sorted_rows(
            capacity.compute_backlog_per_poll(
                events(spark, ROWS * copies), EVENTS, size
            )
        )
        == expected
    )


def test_lookback_recovers_non_superseded_late_records_within_window(spark):
    on_time_df = feed(spark, {1: event(1, "11:00")}, landed="11:05")
    late_rows = [
        event(1, "10:30"),
        event(2, "10:00"),
        event(3, "09:59:59.999999"),
        event(4, "05:00"),
    ]
    feed_df = on_time_df.union(
        feed(spark, dict(enumerate(late_rows, start=2)), landed="11:20")
    )
    coverage_df = feed_audit.compute_lookback_coverage(
        feed_audit.find_late_arrivals(feed_df, EVENTS), hours=(1, 3)
    )
    assert collect_sorted_rows(coverage_df) == [(1, 3, 1, 1 / 3), (3, 3, 2, 2 / 3)]


def test_many_jobs_share_ranges_and_prune_date_partitions(spark, tmp_path):
    events_df = events(
        spark, [event(key, "09:00", day=1 + key // 50) for key in range(150)]
    )
    events_df.withColumn("day", events_df.updated_ts.cast("date")).write.parquet(
        f"{tmp_path}/t", None, "day"
    )
    cursors = [(f"job {key:02d}", at("09:00"), key) for key in range(50)]
    cursors_df = create_local_dataframe(spark, cursors, SCHEMAS["sync_cursors"])
    source_path = f"{tmp_path}/t"
    batches_df = capacity.get_next_batches(
        spark.read.parquet(source_path), EVENTS, cursors_df, 1, date_column="day"
    )
    # Deliberately corrupt the last date partition so the query fails unless it is pruned.
    for file in tmp_path.glob("t/day=2026-01-03/*.parquet"):
        file.write_text("not parquet")
    assert collect_sorted_rows(batches_df, "job_name", "event_id") == [
        (name, key + 1) for name, _, key in cursors
    ]
