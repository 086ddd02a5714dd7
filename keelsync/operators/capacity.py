"""Capacity planning for the sync: pending rows, upcoming batches and backlog per poll.

A `cursors` table here has one row per job: `job_name`, `last_watermark` and `last_key`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.defaults import BATCH_SIZE, POLL_INTERVAL
from keelsync.functions.arithmetic import floor_div, ceil_div
from keelsync.functions.clock import date_of, seconds_between, window_start
from keelsync.functions.hashing import is_sampled
from keelsync.functions.pairs import (
    cursor_sort_key,
    max_cursor_pair,
    pair_columns,
    cursor_pair,
)
from keelsync.functions.predicates import any_of, is_after, is_before
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.joins import salted_lookup_join, forward_asof_join
from keelsync.operators.ordering import (
    SLICE,
    SlicedOrder,
    following,
    group_size,
    with_window_measures,
    aggregate_over_group,
    previous,
    row_number,
    sum_before,
)
from keelsync.session import materialize

# This sample size puts every boundary within 0.5% of its target, with failure probability 4e-9.
_RANGE_SAMPLE_ROWS = 400_000
_POLLS_PER_CHUNK = 4_096
_MAX_PUSHED_RANGES = 32


def get_next_batches(
    source: DataFrame,
    layout: Layout,
    cursors: DataFrame,
    batch_size: int = BATCH_SIZE,
    date_column: str | None = None,
) -> DataFrame:
    """Return each job's next batch, numbered by `row_no`. All jobs share the same source scans.

    Only (watermark, key) pairs are sorted, and only in the slices that may overlap a batch. The
    cursors are sorted with them, and each takes the next `batch_size` pairs. These span at most
    two pages of `batch_size` pairs, which allows an equi-join on the page number. Full rows are
    read only within the batch ranges, with date pruning if the source has a `date_column`.
    """
    cursor_columns = layout.checked_columns
    jobs = cursors.select("job_name", _job_sort_key().alias("_at"))
    pairs = project(source, layout).select(
        *cursor_columns, _row_sort_key(layout).alias("_at")
    )
    combined = pairs.unionByName(jobs, allowMissingColumns=True)
    is_job = F.isnotnull("job_name")
    sliced = SlicedOrder(combined, ["_at", is_job]).with_slice(combined)
    candidates = sliced.join(
        F.broadcast(_select_candidate_slices(sliced, is_job, batch_size)), SLICE
    )
    by_slice = Window.partitionBy(SLICE).orderBy("_at", is_job)
    local_offset = F.count_if(~is_job).over(
        by_slice.rowsBetween(Window.unboundedPreceding, -1)
    )
    global_offset = (F.col("_slice_start") + local_offset).alias("_before")
    numbered = materialize(
        candidates.select("job_name", *cursor_columns, global_offset)
    )

    page = floor_div("_before", batch_size)
    batch_starts = numbered.filter(is_job).select(
        "job_name",
        F.col("_before").alias("_start"),
        F.explode(F.array(page, page + 1)).alias("_page"),
    )
    paged_pairs = numbered.filter(~is_job).select(
        *cursor_columns, "_before", page.alias("_page")
    )
    row_no = F.col("_before") - F.col("_start") + 1
    batch_pairs = materialize(
        paged_pairs.join(batch_starts, "_page")
        .filter(row_no.between(1, batch_size))
        .select("job_name", row_no.cast("int").alias("row_no"), *cursor_columns)
    )
    full_rows = project(
        source.filter(_batch_range_predicate(batch_pairs, layout, date_column)), layout
    )
    return full_rows.join(batch_pairs, cursor_columns).select(
        "job_name", "row_no", *layout.columns
    )


def compute_freshness(
    source: DataFrame, layout: Layout, cursors: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute each job's lag behind the source in rows, runs and seconds.

    The cursors split the source into ranges, whose rows are counted in one pass. A job's backlog
    is the total of the ranges after its cursor.
    """
    watermark = layout.watermark
    jobs = cursors.select("job_name", "last_watermark", _job_sort_key().alias("_at"))
    boundaries = jobs.select("_at").distinct()
    pairs = source.select(*layout.checked_columns)
    range_stats = (
        forward_asof_join(
            pairs, _row_sort_key(layout), boundaries, F.col("_at"), "_end"
        )
        .groupBy(F.col("_end._at").alias("_at"))
        .agg(
            F.count("*").alias("rows"),
            F.min(watermark).alias("first"),
            F.max(watermark).alias("last"),
        )
    )
    # Each range sorts just before the cursor that ends it; the range after all cursors sorts last.
    is_job = F.isnotnull("job_name")
    progress = SlicedOrder(jobs, [F.isnull("_at"), "_at", is_job]).measure(
        jobs.unionByName(range_stats, allowMissingColumns=True),
        passed=sum_before(F.col("rows")),
        total=aggregate_over_group(F.sum, F.col("rows")),
        oldest_pending_ts=following(F.col("first")),
        newest=aggregate_over_group(F.max, F.col("last")),
    )
    pending_rows = F.zeroifnull("total") - F.col("passed")
    return progress.filter(is_job).select(
        "job_name",
        pending_rows.alias("pending_rows"),
        ceil_div(pending_rows, batch_size).alias("runs_needed"),
        "oldest_pending_ts",
        seconds_between("last_watermark", "newest").alias("lag_seconds"),
    )


def plan_batches(
    source: DataFrame, layout: Layout, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Plan the batches of a full load, with the cursors before and after each batch.

    `tied_rows_after` counts the later rows that share the batch's last watermark, which a
    watermark-only cursor would skip.
    """
    watermark = F.col(layout.watermark)
    pair = cursor_pair(layout)
    position = F.col("position")
    numbered = with_window_measures(
        source.select(*layout.checked_columns),
        [layout.watermark, layout.key],
        position=row_number(),
        before=previous(pair),
    )
    # The minimum of this struct gives a batch's first watermark and its last row with that value.
    tie_sort_key = F.struct(
        watermark.alias("watermark"), (-position).alias("minus_position")
    )
    batches = materialize(
        numbered.groupBy(ceil_div(position, batch_size).alias("batch_no")).agg(
            F.count("*").alias("batch_rows"),
            *pair_columns(F.min_by("before", position), "from"),
            *pair_columns(F.max(pair)),
            F.max(position).alias("last_position"),
            F.min(tie_sort_key).alias("head"),
        )
    )
    tie_ends = batches.groupBy(F.col("head.watermark").alias("cursor_watermark")).agg(
        F.max(-F.col("head.minus_position")).alias("tie_end")
    )
    return (
        salted_lookup_join(
            batches, tie_ends, ["cursor_watermark"], spread_by="batch_no"
        )
        .withColumn(
            "tied_rows_after", F.zeroifnull(F.col("tie_end") - F.col("last_position"))
        )
        .drop("last_position", "head", "tie_end")
    )


def compute_balanced_ranges(
    source: DataFrame,
    layout: Layout,
    max_ranges: int = 16,
    sample_rows: int = _RANGE_SAMPLE_ROWS,
) -> DataFrame:
    """Return up to `max_ranges` balanced cursor ranges, with their last pairs and exact row counts.

    The boundaries are quantiles of sampled (watermark, key) pairs, so they can split rows with the
    same watermark. The source itself is only scanned, never sorted.
    """
    pairs = source.select(*layout.checked_columns)
    pair = cursor_pair(layout)
    sample_fraction = sample_rows / max(pairs.count(), 1)
    sample = with_window_measures(
        pairs.filter(is_sampled(layout.key, sample_fraction, seed="ranges")),
        [layout.watermark, layout.key],
        position=row_number(),
        size=group_size(),
    )
    num_ranges = F.least(F.lit(max_ranges), "size")
    prev_boundary_no, boundary_no = (
        floor_div((F.col("position") - offset) * num_ranges, "size")
        for offset in (1, 0)
    )
    boundaries = sample.filter(
        (boundary_no > prev_boundary_no) & (boundary_no < num_ranges)
    ).select(pair.alias("pair"), boundary_no.alias("cut_no"))
    range_stats = (
        forward_asof_join(pairs, pair, boundaries, F.col("pair"), "cut")
        .groupBy("cut.cut_no")
        .agg(max_cursor_pair(layout).alias("last"), F.count("*").alias("range_rows"))
    )
    # Only one row per range remains, so an unpartitioned window is safe.
    range_no = F.row_number().over(Window.orderBy("last")).alias("range_no")
    return range_stats.select(range_no, *pair_columns(F.col("last")), "range_rows")


def compute_backlog_per_poll(
    source: DataFrame,
    layout: Layout,
    batch_size: int = BATCH_SIZE,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Count the new, loaded and waiting rows at each poll that has rows to load.

    The backlog at a poll is cumulative arrivals minus cumulative load capacity, measured from the
    poll at which that balance was lowest. It can therefore be computed with a running sum and a
    running minimum instead of a loop.
    """
    due_ts = window_start(layout.watermark, interval) + F.lit(interval)
    arrivals = source.groupBy(due_ts.alias("due")).agg(F.count("*").alias("arrived"))

    # This unpartitioned window has at most one row per poll, regardless of the source size.
    by_time = Window.orderBy("due")
    poll_no = floor_div(
        seconds_between(F.first("due").over(by_time), "due").cast("bigint"),
        int(interval.total_seconds()),
    )
    balance = F.sum("arrived").over(by_time) - F.col("poll_no") * batch_size
    backlog = F.col("balance") - F.min(F.col("balance") - F.col("arrived")).over(
        by_time
    )
    polls_to_next_arrival = F.lead("poll_no").over(by_time) - F.col("poll_no")
    drain_periods = (
        arrivals.withColumn("poll_no", poll_no)
        .withColumn("balance", balance)
        .withColumn("queue", backlog)
        .withColumn(
            "last_step",
            F.least(ceil_div("queue", batch_size), polls_to_next_arrival) - 1,
        )
    )

    # A large backlog takes many polls to drain, so generate them in chunks spread across tasks.
    step, chunk = F.col("step"), F.col("chunk")
    chunks = F.sequence(F.lit(0), "last_step", F.lit(_POLLS_PER_CHUNK))
    steps = F.sequence(chunk, F.least(chunk + _POLLS_PER_CHUNK - 1, "last_step"))
    remaining_rows = F.col("queue") - step * batch_size
    return (
        drain_periods.withColumn("chunk", F.explode(chunks))
        .repartition(
            source.sparkSession.sparkContext.defaultParallelism, "due", "chunk"
        )
        .withColumn("step", F.explode(steps))
        .select(
            (F.col("due") + step * F.lit(interval)).alias("poll_ts"),
            F.when(step == 0, F.col("arrived")).otherwise(0).alias("new_rows"),
            F.least(remaining_rows, F.lit(batch_size)).alias("loaded_rows"),
            F.greatest(remaining_rows - batch_size, F.lit(0)).alias("waiting_rows"),
        )
    )


def _select_candidate_slices(
    sliced: DataFrame, is_job: Column, batch_size: int
) -> DataFrame:
    """Select slices that contain a cursor or start within `batch_size` rows after such a slice."""
    slice_stats = sliced.groupBy(SLICE).agg(
        F.count_if(~is_job).alias("rows"), F.bool_or(is_job).alias("has_job")
    )
    # Only one row per slice remains, which bounds both this unpartitioned window and the result.
    window = Window.orderBy(SLICE)
    max_batch_end = F.max(F.when(F.col("has_job"), F.col("end") + batch_size)).over(
        window
    )
    return (
        slice_stats.withColumn("end", F.sum("rows").over(window))
        .withColumn("reach", max_batch_end)
        .withColumn("_slice_start", F.col("end") - F.col("rows"))
        .filter(F.col("_slice_start") < F.col("reach"))
        .select(SLICE, "_slice_start")
    )


def _batch_range_predicate(
    batch_pairs: DataFrame, layout: Layout, date_column: str | None
) -> Column:
    """Build a pushdown predicate for the batches, merging adjacent ranges if there are too many."""
    bound_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    pairs = batch_pairs.withColumns(
        {"first": cursor_pair(layout), "last": cursor_pair(layout)}
    )
    group = F.ntile(_MAX_PUSHED_RANGES).over(Window.orderBy("first"))
    ranges = pairs.groupBy("job_name").agg(*bound_aggs).withColumn("group", group)
    conditions = []
    for _, *bounds in ranges.groupBy("group").agg(*bound_aggs).collect():
        lower, upper = (Cursor.of(*bound, layout) for bound in bounds)
        in_range = ~is_before(lower, layout) & ~is_after(upper, layout)
        if date_column:
            date_bounds = (
                date_of(bound.literals(layout)[0]) for bound in (lower, upper)
            )
            in_range &= F.col(date_column).between(*date_bounds)
        conditions.append(in_range)
    return any_of(conditions)


def _row_sort_key(layout: Layout) -> Column:
    return cursor_sort_key(layout.watermark, layout.key)


def _job_sort_key() -> Column:
    return cursor_sort_key("last_watermark", "last_key")
