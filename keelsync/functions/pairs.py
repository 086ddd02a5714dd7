"""Struct expressions for comparing rows and saved cursors in cursor order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelsync.functions.predicates import any_null
from keelsync.layout import Layout


def cursor_pair(layout: Layout) -> Column:
    """Return a row's (watermark, key) pair as a struct."""
    return F.struct(
        F.col(layout.watermark).alias("watermark"), F.col(layout.key).alias("key")
    )


def max_cursor_pair(layout: Layout) -> Column:
    """Aggregate to the maximum (watermark, key) pair, ignoring rows where either is null."""
    return F.max(F.when(~any_null(layout.checked_columns), cursor_pair(layout)))


def pair_columns(pair: Column, prefix: str = "cursor") -> list[Column]:
    """Flatten a pair into the columns `<prefix>_watermark` and `<prefix>_key`."""
    return [
        pair["watermark"].alias(f"{prefix}_watermark"),
        pair["key"].alias(f"{prefix}_key"),
    ]


def cursor_sort_key(watermark_col: str, key_col: str) -> Column:
    """Return a common sort key for rows and cursors, including cursors with null fields.

    Cursors with a null watermark compare equal and sort first. Within a watermark, a null key
    sorts last, because such a cursor skips every row at that watermark.
    """
    has_watermark = F.isnotnull(watermark_col)
    return F.struct(
        F.col(watermark_col).alias("watermark"),
        (has_watermark & F.isnull(key_col)).alias("skips_tie"),
        F.when(has_watermark, F.col(key_col)).alias("key"),
    )
