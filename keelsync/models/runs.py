"""Job run models: load duration and failure risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.defaults import BATCH_SIZE
from keelsync.functions.arithmetic import floor_div
from keelsync.functions.tries import (
    has_outcome,
    is_load_with_row_count,
    has_final_outcome,
    attempt_duration_seconds,
)
from keelsync.models.classifier import Classifier, compute_roc_auc
from keelsync.models.store import ModelStore
from keelsync.operators.ordering import (
    group_size,
    with_window_measures,
    row_number,
    sum_before,
    with_trailing_values,
)
from keelsync.session import materialize

_JOB_KEY = ("job_name",)

# Failures cluster in time, so the features are rolling failure rates over the last N runs.
_RECENT_RUNS = (1, 3, 6, 10, 30)
_FEATURES = [
    *(f"share_of_last_{num_runs}" for num_runs in _RECENT_RUNS),
    "share_of_all",
]
_BASELINE_FEATURE = "share_of_last_10"
# Smooth a job's overall failure rate with a prior of this many successful runs.
_PRIOR_RUNS = 10


def fit_load_time(attempts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Regress load time on batch size per job. Coefficients are null if the size never varies."""
    loads = attempts.filter(is_load_with_row_count() & F.isnotnull("ended_ts"))
    size_varies = F.max("loaded_rows") > F.min("loaded_rows")
    coefficients = loads.groupBy(*_JOB_KEY).agg(
        F.count("*").alias("load_count"),
        F.when(
            size_varies, F.regr_intercept(attempt_duration_seconds(), "loaded_rows")
        ).alias("overhead_seconds"),
        F.when(
            size_varies, F.regr_slope(attempt_duration_seconds(), "loaded_rows")
        ).alias("seconds_per_row"),
    )
    full_batch_seconds = (
        F.col("overhead_seconds") + F.col("seconds_per_row") * batch_size
    )
    return coefficients.withColumn("full_batch_seconds", full_batch_seconds)


def build_failure_examples(attempts: DataFrame) -> DataFrame:
    """Return each run's first load attempt with its `failed` label and features from earlier runs.

    `is_held_out` flags the last 20% of each job's examples.
    """
    is_first_load = (F.col("task_name") == "load") & (F.col("try_number") == 1)
    first_attempts = attempts.filter(is_first_load & has_final_outcome()).select(
        "attempt_id", *_JOB_KEY, "started_ts", has_outcome("failed").alias("failed")
    )
    failed = F.col("failed")
    position = F.col("position")
    numbered = with_window_measures(
        first_attempts,
        ["started_ts", "attempt_id"],
        _JOB_KEY,
        position=row_number(),
        examples=group_size(),
        failures=sum_before(failed.cast("int")),
    )
    return with_trailing_values(
        numbered, _JOB_KEY, "position", failed, max(_RECENT_RUNS), "recent"
    ).select(
        "attempt_id",
        *_JOB_KEY,
        "failed",
        (position > F.col("examples") - floor_div("examples", 5)).alias("is_held_out"),
        *(
            _recent_failure_rate(num_runs).alias(f"share_of_last_{num_runs}")
            for num_runs in _RECENT_RUNS
        ),
        (F.col("failures") / (position - 1 + _PRIOR_RUNS)).alias("share_of_all"),
    )


def train_failure_risk_model(attempts: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and store the failure model, and return the `risk` of each held-out example."""
    examples = materialize(build_failure_examples(attempts))
    is_held_out = F.col("is_held_out")
    model = Classifier.fit(examples.filter(~is_held_out), _FEATURES, "failed")
    store.save_classifiers(failure=model)
    scored = examples.filter(is_held_out).withColumn("risk", model.probability())
    evaluation = scored.withColumnRenamed(_BASELINE_FEATURE, "baseline")
    store.quality.replace(compute_roc_auc(evaluation, "failed", ["risk", "baseline"]))
    return store.predictions.replace(
        scored.select("attempt_id", *_JOB_KEY, "failed", "risk")
    )


def _recent_failure_rate(num_runs: int) -> Column:
    failure_flags = F.slice(F.reverse("recent"), 1, num_runs)
    return F.size(F.array_remove(failure_flags, False)) / F.greatest(
        F.size(failure_flags), F.lit(1)
    )
