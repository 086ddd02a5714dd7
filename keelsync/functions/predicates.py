"""Row predicates for null checks and cursor comparisons."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.layout import Layout


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in columns)


def is_complete(layout: Layout) -> Column:
    """Return whether all of a row's required columns are non-null."""
    return ~any_null(layout.required_columns)


def is_after(cursor: Cursor, layout: Layout) -> Column:
    """Return whether a row is strictly after the cursor.

    Uses scalar comparisons instead of a struct comparison so that Spark can push the predicate
    down to file scans and databases.
    """
    if cursor.watermark is None:
        return F.lit(True)
    watermark = F.col(layout.watermark)
    key = F.col(layout.key)
    cursor_watermark, cursor_key = cursor.literals(layout)
    if cursor.key is None:
        return watermark > cursor_watermark
    return (watermark >= cursor_watermark) & (
        (watermark > cursor_watermark) | (key > cursor_key)
    )


def is_before(cursor: Cursor, layout: Layout) -> Column:
    """Return whether a row is strictly before the cursor, whose watermark and key must be set."""
    watermark = F.col(layout.watermark)
    key = F.col(layout.key)
    cursor_watermark, cursor_key = cursor.literals(layout)
    return (watermark <= cursor_watermark) & (
        (watermark < cursor_watermark) | (key < cursor_key)
    )


def is_between(start: Cursor, end: Cursor | None, layout: Layout) -> Column:
    """Return whether a row is in the range (`start`, `end`], unbounded above if `end` is None."""
    after_start = is_after(start, layout)
    return after_start if end is None else after_start & ~is_after(end, layout)
