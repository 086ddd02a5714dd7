"""Per-run and daily metrics aggregated from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.defaults import BATCH_SIZE
from keelsync.functions.arithmetic import ceil_div
from keelsync.functions.clock import date_of, seconds_between
from keelsync.functions.tries import (
    RUN_KEY,
    has_outcome,
    succeeded,
    attempt_duration_seconds,
)
from keelsync.operators.ordering import group_size, with_window_measures, row_number


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Summarize each run's attempts, loaded rows, duration and status.

    The status is 'committed', 'running' or 'failed'.
    """
    successful_load = F.when(
        succeeded("load"), F.struct("started_ts", "attempt_id", "loaded_rows")
    )
    status = (
        F.when(F.bool_or(succeeded("save")), "committed")
        .when(F.bool_or(has_outcome("running")), "running")
        .otherwise("failed")
    )
    return attempts.groupBy(*RUN_KEY).agg(
        F.count("*").alias("tries"),
        F.count_if(F.col("try_number") > 1).alias("retries"),
        F.max(successful_load)["loaded_rows"].alias("loaded_rows"),
        seconds_between(F.min("started_ts"), F.max("ended_ts")).alias(
            "duration_seconds"
        ),
        status.alias("status"),
    )


def compute_daily_metrics(
    attempts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute daily runs, commits, failures, loaded rows, full batches and p95 load time by job."""
    dated_attempts = attempts.withColumn("run_date", date_of("run_ts"))
    group_keys = ["job_name", "run_date"]
    loaded_rows = F.when(succeeded("load"), F.col("loaded_rows"))
    run_metrics = {
        "runs": F.lit(1),
        "committed_runs": F.bool_or(succeeded("save")).cast("int"),
        "failed_tries": F.count_if(has_outcome("failed")),
        "loaded_rows": F.zeroifnull(F.sum(loaded_rows)),
        "full_batches": F.count_if(loaded_rows >= batch_size),
    }
    totals = (
        dated_attempts.groupBy(*group_keys, "run_ts")
        .agg(*(expr.alias(name) for name, expr in run_metrics.items()))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in run_metrics))
    )

    # Spark's exact percentile holds a whole group in memory, so select the p95 row by rank instead.
    load_durations = dated_attempts.filter(
        succeeded("load") & F.isnotnull("ended_ts")
    ).select(*group_keys, "attempt_id", attempt_duration_seconds().alias("seconds"))
    p95 = (
        with_window_measures(
            load_durations,
            ["seconds", "attempt_id"],
            group_keys,
            position=row_number(),
            loads=group_size(),
        )
        .filter(F.col("position") == ceil_div(95 * F.col("loads"), 100))
        .select(*group_keys, F.col("seconds").alias("p95_load_seconds"))
    )
    return totals.join(p95, group_keys, "left")
