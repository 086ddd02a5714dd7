"""Incremental extraction in cursor order: the backlog, the next batch, and batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.defaults import BATCH_SIZE
from keelsync.functions.pairs import max_cursor_pair, pair_columns
from keelsync.functions.predicates import any_null, is_after, is_between
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.ordering import SLICE, SlicedOrder, row_number

_MAX_PAIRS_TO_SORT = 200_000
# With 16 sampled pairs per batch, the probability that the 40th is inside the batch is below 1e-6.
_PROBES_PER_BATCH = 16
_BOUNDING_PROBE = 40


def backlog(source: DataFrame, layout: Layout, cursor: Cursor) -> DataFrame:
    """Return all rows after the cursor, projected to the declared columns."""
    return project(source, layout).filter(is_after(cursor, layout))


def extract_batch(
    source: DataFrame, layout: Layout, cursor: Cursor, size: int | None = BATCH_SIZE
) -> DataFrame:
    """Return the first `size` rows of the backlog, or the whole backlog if `size` is None."""
    end_cursor = find_batch_end(source, layout, cursor, size)
    return project(source, layout).filter(is_between(cursor, end_cursor, layout))


def find_batch_end(
    source: DataFrame,
    layout: Layout,
    cursor: Cursor,
    size: int | None,
    max_pairs_to_sort: int = _MAX_PAIRS_TO_SORT,
) -> Cursor | None:
    """Return the cursor of backlog row number `size`, or None if the batch is the whole backlog.

    A sort and limit would send `size` full rows from every partition to one task. With the end
    cursor known, the batch becomes a simple filter. The search reads only the two cursor columns
    and narrows the backlog first, so at most roughly `max_pairs_to_sort` pairs are sorted.
    """
    upper_bound = likely_bound(source, layout, cursor, size)
    bounded_df = project(source, layout).filter(is_between(cursor, upper_bound, layout))
    end_cursor = find_nth_cursor(bounded_df, layout, cursor, size, max_pairs_to_sort)
    if end_cursor is None and upper_bound is not None:
        cursors_df = _select_cursors_after(source, layout, cursor)
        return _find_nth_by_slicing(cursors_df, layout, size, max_pairs_to_sort)
    return end_cursor


def likely_bound(
    source: DataFrame, layout: Layout, cursor: Cursor, size: int | None
) -> Cursor | None:
    """Sample an upper bound two or three batches ahead; return None if the backlog is too short."""
    if size is None:
        return None
    check_batch_size(size)
    sample_df = _select_cursors_after(source, layout, cursor).sample(
        min(1.0, _PROBES_PER_BATCH / size), seed=0
    )
    return _find_nth_by_sorting(sample_df, layout, _BOUNDING_PROBE)


def find_nth_cursor(
    bounded_df: DataFrame,
    layout: Layout,
    cursor: Cursor,
    size: int | None,
    max_pairs_to_sort: int = _MAX_PAIRS_TO_SORT,
) -> Cursor | None:
    """Find the batch's end cursor among rows already filtered up to their `likely_bound`."""
    if size is None:
        return None
    cursors_df = _select_cursors_after(bounded_df, layout, cursor)
    if size * _BOUNDING_PROBE <= max_pairs_to_sort * _PROBES_PER_BATCH:
        return _find_nth_by_sorting(cursors_df, layout, size)
    return _find_nth_by_slicing(cursors_df, layout, size, max_pairs_to_sort)


def check_batch_size(size: int | None) -> None:
    if size is not None and size < 1:
        raise ValueError(f"a batch must hold at least one row, not {size}")


def compute_batch_cursors(rows: DataFrame, layout: Layout, batch_col: str) -> DataFrame:
    """Return the row count and end cursor for each value of `batch_col`."""
    return (
        rows.groupBy(batch_col)
        .agg(F.count("*").alias("batch_rows"), max_cursor_pair(layout).alias("last"))
        .select(batch_col, "batch_rows", *pair_columns(F.col("last")))
    )


def sort_by_cursor(
    rows: DataFrame,
    layout: Layout,
    group_by: tuple[str, ...] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Sort rows by group, watermark and key, and add a 1-based `row_no` within each group.

    Passing `row_count`, even as an estimate, avoids an extra scan.
    """
    order_by = [layout.watermark, layout.key]
    order = SlicedOrder(rows, order_by, group_by, row_count)
    numbered_df = order.measure(order.with_slice(rows), row_no=row_number())
    # The data is already range-partitioned, so a global sort needs no second shuffle.
    return numbered_df.sortWithinPartitions(SLICE, *group_by, *order_by).drop(SLICE)


def _select_cursors_after(
    source: DataFrame, layout: Layout, cursor: Cursor
) -> DataFrame:
    cursors_df = backlog(source, layout, cursor).select(*layout.checked_columns)
    return cursors_df.filter(~any_null(cursors_df.columns))


def _find_nth_by_slicing(
    cursors_df: DataFrame, layout: Layout, position: int, max_pairs_to_sort: int
) -> Cursor | None:
    """Repeatedly narrow to the slice containing `position` until it is small enough to sort."""
    candidate_count = cursors_df.count()
    if candidate_count < position:
        return None
    while candidate_count > max_pairs_to_sort:
        order = SlicedOrder(
            cursors_df,
            [layout.watermark, layout.key],
            row_count=candidate_count,
            max_slice_rows=max_pairs_to_sort // 2,
        )
        sliced_df = order.with_slice(cursors_df)
        for slice_id, slice_size in sorted(sliced_df.groupBy(SLICE).count().collect()):
            if position <= slice_size:
                break
            position -= slice_size
        if slice_size == candidate_count:
            break  # Duplicates of a single cursor pair cannot be split further.
        cursors_df = sliced_df.filter(F.col(SLICE) == slice_id).drop(SLICE)
        candidate_count = slice_size
    return _find_nth_by_sorting(cursors_df, layout, position)


def _find_nth_by_sorting(
    cursors_df: DataFrame, layout: Layout, position: int
) -> Cursor | None:
    first_n_df = cursors_df.orderBy(layout.watermark, layout.key).limit(position)
    row_count, max_pair = first_n_df.agg(F.count("*"), max_cursor_pair(layout)).first()
    return Cursor.of(*max_pair, layout) if row_count == position else None
