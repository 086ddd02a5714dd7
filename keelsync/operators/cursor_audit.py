"""Audits of the cursor history, which has one row per saved cursor.

Its columns are `commit_id`, `job_name`, `run_ts` (null for a manual edit), `saved_ts` and
`cursor_json`. Cursors are expected to have a timestamp watermark and an integer key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.defaults import POLL_INTERVAL
from keelsync.functions import json_values as js
from keelsync.functions.clock import seconds_between, window_start
from keelsync.functions.columns import prevent_pushdown
from keelsync.functions.pairs import cursor_sort_key
from keelsync.functions.predicates import any_null, any_of, is_true
from keelsync.functions.tries import RUN_KEY, succeeded
from keelsync.layout import Layout
from keelsync.operators.joins import salted_lookup_join, forward_asof_join
from keelsync.operators.merge import get_latest_per_key
from keelsync.operators.ordering import SlicedOrder, max_before, previous

_CURSOR_FIELDS = ("last_watermark", "last_key")
COMMIT_ORDER = ("saved_ts", "commit_id")


def decode_cursors(commits: DataFrame) -> DataFrame:
    """Add `is_readable` and the parsed `last_watermark` and `last_key` (null if unreadable)."""
    tokens = F.col("_saved")
    watermark_token, key_token = (tokens[name] for name in _CURSOR_FIELDS)
    watermark_text = js.string_value(watermark_token)
    parsed_fields = {
        "last_watermark": js.parse_matching(
            watermark_text, js.DATE_AND_TIME, "timestamp_ntz"
        ),
        "last_key": js.parse_integer(js.number_text(key_token)),
    }
    has_bad_value = any_of(
        tokens[name].isNotNull() & F.isnull(name) for name in _CURSOR_FIELDS
    )
    valid_cursor = F.when(
        tokens.isNotNull() & ~has_bad_value, F.struct(*_CURSOR_FIELDS)
    )
    return (
        js.with_json_fields(commits, "cursor_json", _CURSOR_FIELDS, "_saved")
        .withColumns(parsed_fields)
        .select(*commits.columns, prevent_pushdown(valid_cursor).alias("_cursor"))
        .select(
            *commits.columns, F.isnotnull("_cursor").alias("is_readable"), "_cursor.*"
        )
    )


def classify_cursor_movements(commits: DataFrame) -> DataFrame:
    """Label readable commits 'first', 'forward', 'same' or 'back', and the rest 'corrupt'."""
    cursor = cursor_sort_key(*_CURSOR_FIELDS)
    prev_cursor = F.col("before")
    with_previous = SlicedOrder(commits, COMMIT_ORDER, ["job_name"]).measure(
        decode_cursors(commits), before=previous(F.when(F.col("is_readable"), cursor))
    )
    movement = (
        F.when(~F.col("is_readable"), "corrupt")
        .when(prev_cursor.isNull(), "first")
        .when(cursor > prev_cursor, "forward")
        .when(cursor < prev_cursor, "back")
        .otherwise("same")
    )
    return with_previous.select(
        "commit_id", "job_name", *_CURSOR_FIELDS, movement.alias("movement")
    )


def get_cursor_statuses(
    commits: DataFrame, stale_after: timedelta = 3 * POLL_INTERVAL
) -> DataFrame:
    """Classify each job's latest commit as 'corrupt', 'unset', 'stale' or 'fresh'.

    Lag is measured against the latest commit of any job, so it is independent of the current time.
    """
    latest_commit_ts = commits.agg(F.max("saved_ts")).scalar()
    status = (
        F.when(~F.col("is_readable"), "corrupt")
        .when(F.isnull("last_watermark"), "unset")
        .when(F.col("lag_seconds") > stale_after.total_seconds(), "stale")
        .otherwise("fresh")
    )
    return (
        decode_cursors(get_latest_per_key(commits, ["job_name"], COMMIT_ORDER))
        .withColumn("lag_seconds", seconds_between("last_watermark", latest_commit_ts))
        .select(
            "job_name",
            "commit_id",
            *_CURSOR_FIELDS,
            "lag_seconds",
            status.alias("status"),
        )
    )


def compute_load_lineage(
    table: DataFrame, layout: Layout, commits: DataFrame, job_name: str
) -> DataFrame:
    """Match each row to the job's earliest commit with a cursor at or past it, and compute the lag.

    Only a commit that sets a new high-water mark can be the earliest. Those increase in both time
    and cursor order, so a forward as-of join finds the match.
    """
    job_commits = commits.filter(F.col("job_name") == job_name)
    commit_sort_key = cursor_sort_key(*_CURSOR_FIELDS)
    advancing_commits = (
        SlicedOrder(job_commits, COMMIT_ORDER)
        .measure(
            decode_cursors(job_commits).filter(~any_null(_CURSOR_FIELDS)),
            furthest=max_before(commit_sort_key),
        )
        .filter(F.isnull("furthest") | (commit_sort_key > F.col("furthest")))
        .select("commit_id", "saved_ts", *_CURSOR_FIELDS)
    )
    pairs = table.select(*layout.checked_columns)
    row_sort_key = cursor_sort_key(layout.watermark, layout.key)
    return forward_asof_join(
        pairs, row_sort_key, advancing_commits, commit_sort_key, "commit"
    ).select(
        *pairs.columns,
        "commit.commit_id",
        "commit.saved_ts",
        seconds_between(layout.watermark, "commit.saved_ts").alias("lag_seconds"),
    )


def find_unverified_commits(commits: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find commits made manually, or before their run's load and check had both succeeded."""
    annotated = _with_unverified_reason(commits, attempts)
    return annotated.select("commit_id", *RUN_KEY, "saved_ts", "reason").filter(
        F.isnotnull("reason")
    )


def with_rejection_reason(commits: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each commit's cursor with the `reason` not to resume from it (null if there is none).

    The reasons are 'unreadable', 'no_load' and 'no_check'. A readable manual edit is trusted.
    """
    reason = F.when(~F.col("is_readable"), "unreadable")
    reason = reason.when(F.isnotnull("run_ts"), F.col("reason"))
    annotated = decode_cursors(_with_unverified_reason(commits, attempts))
    return annotated.select(
        "job_name", *COMMIT_ORDER, *_CURSOR_FIELDS, reason.alias("reason")
    )


def find_uncommitted_loads(
    loads: DataFrame, commits: DataFrame, timeout: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find loads whose run committed no cursor between `ended_ts` and `timeout` later.

    That interval covers the rest of one tumbling window and the start of the next. So a load only
    needs to be compared with the last commit in its own window and the first in the next.
    """
    saved_ts = F.col("saved_ts")
    is_same_window = F.col("windows_back") == 0
    window = window_start(saved_ts, timeout) - F.col("windows_back") * F.lit(timeout)
    commit_bounds = (
        commits.withColumn("windows_back", F.explode(F.lit([0, 1])))
        .groupBy(*RUN_KEY, window.alias("window"))
        .agg(
            F.max(F.when(is_same_window, saved_ts)).alias("last_save"),
            F.min(F.when(~is_same_window, saved_ts)).alias("next_save"),
        )
    )
    ended_ts = F.col("ended_ts")
    is_committed = (F.col("last_save") >= ended_ts) | (
        F.col("next_save") <= ended_ts + F.lit(timeout)
    )
    windowed_loads = loads.withColumn("window", window_start(ended_ts, timeout))
    return (
        salted_lookup_join(
            windowed_loads, commit_bounds, [*RUN_KEY, "window"], spread_by="attempt_id"
        )
        .filter(~is_true(is_committed))
        .select(*loads.columns)
    )


def _with_unverified_reason(commits: DataFrame, attempts: DataFrame) -> DataFrame:
    first_successes = attempts.groupBy(*RUN_KEY).agg(
        F.min(F.when(succeeded("load"), F.col("ended_ts"))).alias("load"),
        F.min(F.when(succeeded("check"), F.col("ended_ts"))).alias("check"),
    )
    reason = (
        F.when(F.isnull("run_ts"), "manual")
        .when(~is_true(F.col("load") <= F.col("saved_ts")), "no_load")
        .when(~is_true(F.col("check") <= F.col("saved_ts")), "no_check")
    )
    joined = salted_lookup_join(
        commits, first_successes, RUN_KEY, spread_by="commit_id"
    )
    return joined.select(*commits.columns, reason.alias("reason"))
