"""Window functions that scale to groups of any size.

A standard window sends each group to one task, and an unpartitioned window sends the whole table
to one task. This module first range-partitions rows into roughly equal *slices* at sampled pivots.
Windows run within each slice, and contributions from the group's other slices come from a table of
per-slice aggregates. The pivots only affect load balance: results match the standard window.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelsync.functions.arithmetic import floor_div
from keelsync.functions.columns import as_column
from keelsync.operators.pivots import SORT_KEY, Pivots

SLICE = "_slice"

# Use one slice per core, unless the slice size would fall outside these bounds.
_MIN_SLICE_ROWS = 5_000
_MAX_SLICE_ROWS = 500_000
_MIN_SLICES = 8
_ROWS_PER_BLOCK = 4_096


class WindowMeasure(NamedTuple):
    """A window function that can be computed per slice and then combined.

    `scan` applies the function to a named column, both within a slice and across slice totals.
    `total` aggregates a named column over a whole slice. `combine` merges a row's within-slice
    result with the cross-slice result, which is null when the group lies in a single slice.
    """

    value: Column
    scan: Callable[[str, WindowSpec], Column]
    total: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        lambda name, window: F.sum(name).over(_preceding_frame(window)),
        F.sum,
        lambda in_slice, cross_slice: F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number, as a bigint."""
    count = sum_before(F.lit(1))
    return count._replace(
        combine=lambda in_slice, cross_slice: count.combine(in_slice, cross_slice) + 1
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows."""
    return WindowMeasure(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        F.max,
        F.greatest,
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the previous non-null value (lag, ignoring nulls)."""
    return WindowMeasure(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda name: F.max_by(name, _sort_key_if_not_null(name)),
        F.coalesce,
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the next non-null value (lead, ignoring nulls)."""
    return WindowMeasure(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda name: F.min_by(name, _sort_key_if_not_null(name)),
        F.coalesce,
    )


def aggregate_over_group(
    agg_func: Callable[[str], Column], value: Column
) -> WindowMeasure:
    """Return a measure that applies `agg_func` (sum, min or max) over the row's whole group."""
    return WindowMeasure(
        value,
        lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        agg_func,
        lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


def group_size() -> WindowMeasure:
    return aggregate_over_group(F.sum, F.lit(1))


class SlicedOrder:
    """An ascending sort order within optional groups, range-partitioned into slices.

    Slice boundaries come from counting and sampling `reference_df`; only its order and group
    columns are read. It can be a cheaper proxy for the rows passed to `measure`, as long as those
    columns have the same types. Negate a numeric column to sort it descending. Nulls sort first.
    The order must have no ties for results to be deterministic.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
        row_count: int | None = None,
        max_slice_rows: int = _MAX_SLICE_ROWS,
    ):
        self._order_by = list(order_by)
        self._group_by = list(group_by)
        row_count = reference_df.count() if row_count is None else row_count
        num_cores = reference_df.sparkSession.sparkContext.defaultParallelism
        max_useful_slices = max(_MIN_SLICES, row_count // _MIN_SLICE_ROWS)
        num_slices = max(
            min(num_cores, max_useful_slices), math.ceil(row_count / max_slice_rows)
        )
        sort_keys_df = reference_df.select(self._place().alias(SORT_KEY))
        self._pivots = Pivots.of_sample(sort_keys_df, row_count, num_slices - 1)

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE`, a slice ID that is non-decreasing in sort order."""
        return self._pivots.locate(
            rows.withColumn(SORT_KEY, self._place()), SLICE
        ).drop(SORT_KEY)

    def measure(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, shuffling the rows once.

        Slice n becomes partition n, so the result is sorted by the group and order columns. `rows`
        is read again for the slice totals and must be deterministic. An existing `SLICE` column
        is preserved.
        """
        if SLICE not in rows.columns:
            return self.measure(self.with_slice(rows), **measures).drop(SLICE)
        return self._measure(
            rows.repartitionById(len(self._pivots) + 1, SLICE), rows, measures
        )

    def measure_again(
        self, partitioned_df: DataFrame, **measures: WindowMeasure
    ) -> DataFrame:
        """Add measures to a `measure` result that still has `SLICE`, without another shuffle."""
        return self._measure(partitioned_df, partitioned_df, measures)

    def _measure(
        self,
        rows: DataFrame,
        totals_input_df: DataFrame,
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        values = {name: measure.value for name, measure in measures.items()}
        slice_window = Window.partitionBy(SLICE, *self._group_by).orderBy(
            *self._order_by
        )
        in_slice_df = rows.withColumns(values).withColumns(
            {
                name: measure.scan(name, slice_window)
                for name, measure in measures.items()
            }
        )
        # Small enough to broadcast: only a slice's first and last groups can span other slices.
        cross_slice_df = F.broadcast(
            self._from_other_slices(totals_input_df.withColumns(values), measures)
        )
        joined_df = in_slice_df.join(
            cross_slice_df, self._piece() == F.col("_piece"), "left"
        )
        return joined_df.withColumns(
            {
                name: measure.combine(F.col(name), F.col("_outside")[name])
                for name, measure in measures.items()
            }
        ).drop("_piece", "_outside")

    def _from_other_slices(
        self, values_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        totals_df = (
            values_df.filter(self._may_span_slices())
            .withColumn(SORT_KEY, self._place())
            .groupBy(SLICE, *self._group_by)
            .agg(
                *(measure.total(name).alias(name) for name, measure in measures.items())
            )
        )
        cross_slice_window = Window.partitionBy(*self._group_by).orderBy(SLICE)
        window_exprs = (
            measure.scan(name, cross_slice_window).alias(name)
            for name, measure in measures.items()
        )
        return totals_df.select(
            self._piece().alias("_piece"), F.struct(*window_exprs).alias("_outside")
        )

    def _may_span_slices(self) -> Column:
        """Check whether a row is in the same group as either boundary pivot of its slice."""
        if not self._group_by:
            return F.lit(True)
        bounds = (self._pivots.at(F.col(SLICE) - offset)[SORT_KEY] for offset in (0, 1))
        fields = [f"part_{index}" for index in range(len(self._group_by))]
        upper, lower = (
            _to_struct([bound[field] for field in fields]) for bound in bounds
        )
        group = _to_struct(self._group_by)
        return (group == upper) | (group == lower)

    def _place(self) -> Column:
        return _to_struct([*self._group_by, *self._order_by])

    def _piece(self) -> Column:
        return _to_struct([SLICE, *self._group_by])


def with_window_measures(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    row_count: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures to `rows`, which should be cheap to rescan.

    Passing `row_count`, even as an estimate, avoids an extra scan.
    """
    return SlicedOrder(rows, order_by, group_by, row_count).measure(rows, **measures)


def with_trailing_values(
    rows: DataFrame,
    group_by: Sequence[str],
    position_col: str,
    value: Column,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add an array of up to `window_size` values preceding each row, oldest first.

    `position_col` must number each group's rows without gaps. Groups are split into blocks of
    consecutive rows, and each block also gets a copy of the preceding `window_size` rows.
    """
    block_size = max(_ROWS_PER_BLOCK, window_size)
    own_block, last_block = (
        floor_div(F.col(position_col) + offset, block_size)
        for offset in (0, window_size)
    )
    window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy(position_col)
        .rowsBetween(-window_size, -1)
    )
    return (
        rows.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumn(output_col, F.collect_list(value).over(window))
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key_if_not_null(name: str) -> Column:
    return F.when(F.isnotnull(name), F.col(SORT_KEY))


def _to_struct(columns: Sequence[Column | str]) -> Column:
    return F.struct(
        *(
            as_column(column).alias(f"part_{index}")
            for index, column in enumerate(columns)
        )
    )
