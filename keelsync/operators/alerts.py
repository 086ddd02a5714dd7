"""Run log alerts. The log may be skewed towards one job, so ordered windows use range slices."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keelsync.defaults import MAX_RETRIES, POLL_INTERVAL
from keelsync.functions.arithmetic import floor_div, ceil_div
from keelsync.functions.clock import seconds_between
from keelsync.functions.columns import prevent_pushdown
from keelsync.functions.tries import (
    RUN_KEY,
    has_outcome,
    is_load_with_row_count,
    has_final_outcome,
    attempt_end_ts,
)
from keelsync.operators.ordering import (
    SlicedOrder,
    following,
    with_window_measures,
    max_before,
    row_number,
    sum_before,
    with_trailing_values,
)

_JOB_KEY = ("job_name",)
_ATTEMPT_ORDER = ("started_ts", "attempt_id")
_LOAD_ORDER = ("run_ts", "attempt_id")


def find_failure_streaks(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least `min_failures` failed attempts, and when the job recovered."""
    is_failed = has_outcome("failed")
    first_failure = F.min(F.when(is_failed, F.struct(*_ATTEMPT_ORDER)))
    last_failure = F.max(F.when(is_failed, F.struct(*_ATTEMPT_ORDER, "error_text")))
    return (
        _group_into_streaks(
            attempts.filter(has_final_outcome()), _ATTEMPT_ORDER, ended_by=~is_failed
        )
        .agg(
            first_failure["attempt_id"].alias("first_attempt_id"),
            F.count_if(is_failed).alias("failed_tries"),
            first_failure["started_ts"].alias("first_ts"),
            last_failure["started_ts"].alias("last_ts"),
            last_failure["error_text"].alias("last_error"),
            F.max(F.when(~is_failed, F.col("started_ts"))).alias("recovered_ts"),
        )
        .filter(F.col("failed_tries") >= min_failures)
        .drop("spell")
    )


def find_empty_load_streaks(attempts: DataFrame, min_loads: int = 3) -> DataFrame:
    """Find streaks of at least `min_loads` empty loads, and flag those that are ongoing."""
    is_empty = F.col("loaded_rows") == 0
    first_empty_load = F.min(F.when(is_empty, F.struct(*_LOAD_ORDER)))
    return (
        _group_into_streaks(
            attempts.filter(is_load_with_row_count()), _LOAD_ORDER, ended_by=~is_empty
        )
        .agg(
            first_empty_load["attempt_id"].alias("first_attempt_id"),
            F.count_if(is_empty).alias("empty_loads"),
            first_empty_load["run_ts"].alias("first_run_ts"),
            F.max(F.when(is_empty, F.col("run_ts"))).alias("last_run_ts"),
            F.bool_and(is_empty).alias("is_open"),
        )
        .filter(F.col("empty_loads") >= min_loads)
        .drop("spell")
    )


def find_long_retries(
    attempts: DataFrame,
    longer_than: timedelta = timedelta(hours=2),
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Find retried tasks spanning more than `longer_than`, and flag exhausted retries."""
    is_exhausted = has_outcome("failed") & (F.col("try_number") > max_retries)
    last_attempt = F.max(
        F.struct("try_number", "attempt_id", "outcome", is_exhausted.alias("gave_up"))
    )
    return (
        attempts.groupBy(*RUN_KEY, "task_name")
        .agg(
            F.count("*").alias("tries"),
            seconds_between(F.min("started_ts"), F.max(attempt_end_ts())).alias(
                "window_seconds"
            ),
            last_attempt["outcome"].alias("last_outcome"),
            last_attempt["gave_up"].alias("is_exhausted"),
        )
        .filter(
            (F.col("tries") > 1)
            & (F.col("window_seconds") > longer_than.total_seconds())
        )
    )


def find_volume_anomalies(
    attempts: DataFrame,
    history_size: int = 72,
    min_history: int = 12,
    tolerance: int = 5,
) -> DataFrame:
    """Find loads more than `tolerance` median absolute deviations from the job's rolling median."""
    loads = attempts.filter(is_load_with_row_count()).select(
        "attempt_id", *RUN_KEY, "loaded_rows"
    )
    row_count = F.col("loaded_rows")
    median = F.col("usual_rows")
    numbered = with_window_measures(loads, _LOAD_ORDER, _JOB_KEY, position=row_number())
    median_deviation = _lower_median(
        F.transform("history", lambda count: F.abs(count - median))
    )
    return (
        with_trailing_values(
            numbered, _JOB_KEY, "position", row_count, history_size, "history"
        )
        .filter(F.size("history") >= min_history)
        .withColumn("usual_rows", prevent_pushdown(_lower_median(F.col("history"))))
        .select(*loads.columns, median, median_deviation.alias("usual_spread"))
        .filter(
            F.abs(row_count - median) > tolerance * F.greatest("usual_spread", F.lit(1))
        )
    )


def find_overlapping_runs(attempts: DataFrame) -> DataFrame:
    """Find runs that started while an earlier run of the same job was still in progress."""
    runs = attempts.groupBy(*RUN_KEY).agg(
        F.min("started_ts").alias("run_start"), F.max(attempt_end_ts()).alias("run_end")
    )
    # Attempts have the same time distribution as their runs and can be sampled without a shuffle.
    sample_source = attempts.withColumnRenamed("started_ts", "run_start")
    return (
        SlicedOrder(sample_source, ["run_start", "run_ts"], _JOB_KEY)
        .measure(runs, busy_until=max_before(F.col("run_end")))
        .filter(F.col("run_start") < F.col("busy_until"))
    )


def find_schedule_gaps(
    attempts: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find gaps in which a job missed at least one scheduled slot.

    A stopped job has an open gap, with a null `next_run_ts`, that extends through the latest slot
    of any job. This keeps the result independent of the current time.
    """
    last_slot = attempts.agg(F.max("run_ts")).scalar()
    last_missed_slot = F.coalesce(F.col("next_run_ts") - F.lit(interval), last_slot)
    gap_seconds = (last_missed_slot - F.col("run_ts")).cast("bigint")
    missed_slots = floor_div(gap_seconds, int(interval.total_seconds())).alias(
        "missed_slots"
    )
    return (
        SlicedOrder(attempts, ["run_ts"], _JOB_KEY)
        .measure(
            attempts.select(*RUN_KEY).distinct(), next_run_ts=following(F.col("run_ts"))
        )
        .select(
            *_JOB_KEY, F.col("run_ts").alias("last_run_ts"), "next_run_ts", missed_slots
        )
        .filter(F.col("missed_slots") > 0)
    )


def _group_into_streaks(
    attempts: DataFrame, order_by: Sequence[str], ended_by: Column
) -> GroupedData:
    """Group each job's attempts into streaks, each including the attempt that ends it."""
    numbered = with_window_measures(
        attempts, order_by, _JOB_KEY, spell=sum_before(ended_by.cast("int"))
    )
    return numbered.groupBy(*_JOB_KEY, "spell")


def _lower_median(values: Column) -> Column:
    return F.try_element_at(
        F.sort_array(values), ceil_div(F.size(values), 2).cast("int")
    )
