"""Boundary tests for alert thresholds."""

from datetime import timedelta

from keelsync.cursor import Cursor
from keelsync.operators import alerts
from keelsync.operators.cursor_audit import get_cursor_statuses
from keelsync.operators.run_metrics import compute_daily_metrics
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS
from tests.building import at
from tests.comparing import collect_sorted_rows, collect_sorted_values


def load(slot: int, rows: int = 1, seconds: float = 1, try_number: int = 1) -> tuple:
    """Build a successful load attempt that starts on time in the given 20-minute slot."""
    start = at("00:00") + timedelta(minutes=20 * slot)
    end = start + timedelta(seconds=seconds)
    return slot, "main", start, "load", try_number, start, end, "success", rows, None


def run_log(spark, attempts):
    return create_local_dataframe(spark, attempts, SCHEMAS["task_attempts"])


def test_empty_load_streak_requires_three_loads_and_stays_open_at_end_of_log(spark):
    row_counts = [0, 0, 5, 0, 0, 0, 5, 0, 0, 0, 0]
    streaks_df = alerts.find_empty_load_streaks(
        run_log(spark, map(load, range(len(row_counts)), row_counts))
    )
    assert collect_sorted_rows(
        streaks_df, "first_attempt_id", "empty_loads", "is_open"
    ) == [
        (3, 3, False),
        (7, 4, True),
    ]


def test_volume_anomaly_requires_twelve_prior_loads_and_over_five_deviations(spark):
    row_counts = [*[100] * 11, 900, 105, 106, 94]
    anomalies_df = alerts.find_volume_anomalies(
        run_log(spark, map(load, range(len(row_counts)), row_counts))
    )
    assert collect_sorted_rows(
        anomalies_df, "loaded_rows", "usual_rows", "usual_spread"
    ) == [
        (94, 100, 0),
        (106, 100, 0),
    ]


def test_long_run_overlaps_runs_starting_strictly_before_it_ends(spark):
    overlaps_df = alerts.find_overlapping_runs(
        run_log(spark, [load(0, seconds=3_600), load(1), load(2), load(3)])
    )
    assert collect_sorted_rows(overlaps_df, "run_ts", "busy_until") == [
        (at("00:20"), at("01:00")),
        (at("00:40"), at("01:00")),
    ]


def test_long_retry_alert_requires_more_than_two_hours(spark):
    attempts = [load(0), load(0, 1, 7_200, 2), load(1), load(1, 1, 7_200.000001, 2)]
    long_retries_df = alerts.find_long_retries(
        run_log(spark, [*attempts, load(2, seconds=9_000)])
    )
    assert collect_sorted_rows(long_retries_df, "run_ts", "window_seconds") == [
        (at("00:20"), 7_200.000001)
    ]


def test_schedule_gap_counts_missed_slots(spark):
    gaps_df = alerts.find_schedule_gaps(run_log(spark, map(load, [0, 1, 4])))
    assert collect_sorted_rows(gaps_df) == [("main", at("00:20"), at("01:20"), 2)]


def test_stopped_job_misses_every_slot_through_end_of_log(spark):
    attempt_id, _, *rest = load(5)
    gaps_df = alerts.find_schedule_gaps(
        run_log(spark, [load(0), load(1), (attempt_id, "other", *rest)])
    )
    assert collect_sorted_rows(gaps_df) == [("main", at("00:20"), None, 4)]


def test_p95_of_twenty_one_load_durations_is_twentieth_value(spark):
    metrics_df = compute_daily_metrics(
        run_log(spark, [load(slot, seconds=slot) for slot in range(1, 22)])
    )
    assert collect_sorted_values(metrics_df, "p95_load_seconds") == [20]


def test_cursor_status_uses_only_latest_commit_per_job(spark):
    serialized_cursors = {
        "fresh": Cursor(at("11:00"), 1).to_json(),
        "stale": Cursor(at("10:59:59.999999")).to_json(),
        "unset": Cursor(None, 1).to_json(),
        # Synthetic JSON, deliberately truncated.
        "corrupt": '{"last_watermark": ',
    }
    commits = [
        (1, name, None, at("12:00"), serialized_cursors["fresh"])
        for name in serialized_cursors
    ]
    commits += [
        (2, name, None, at("12:00"), cursor_json)
        for name, cursor_json in serialized_cursors.items()
    ]
    statuses_df = get_cursor_statuses(
        create_local_dataframe(spark, commits, SCHEMAS["cursor_commits"])
    )
    assert collect_sorted_rows(statuses_df, "job_name", "status") == [
        (name, name) for name in sorted(serialized_cursors)
    ]
