"""Expressions for the run log, which has one row per 'load', 'check' or 'save' task attempt."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelsync.functions.clock import seconds_between

# A run is identified by its job name and scheduled timestamp.
RUN_KEY = ("job_name", "run_ts")


def has_outcome(outcome: str) -> Column:
    """Check an attempt's outcome, returning false (not null) for a lost attempt with no outcome."""
    return F.col("outcome").eqNullSafe(outcome)


def has_final_outcome() -> Column:
    return F.col("outcome").isin("success", "failed")


def succeeded(task_name: str) -> Column:
    return (F.col("task_name") == task_name) & has_outcome("success")


def is_load_with_row_count() -> Column:
    """Return whether an attempt is a successful load with a recorded row count."""
    return succeeded("load") & F.isnotnull("loaded_rows")


def attempt_end_ts() -> Column:
    """Return an attempt's end time, falling back to its start time if it never finished."""
    return F.coalesce("ended_ts", "started_ts")


def attempt_duration_seconds() -> Column:
    return seconds_between("started_ts", "ended_ts")
