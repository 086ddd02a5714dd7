"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str | int) -> Column:
    """Convert a string to a column reference or a number to a literal. Columns are unchanged."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def prevent_pushdown(expr: Column) -> Column:
    """Stop `expr` from being inlined into downstream filters. Must be a top-level select column.

    Predicate pushdown inlines the expression of every column a filter references, and Spark then
    evaluates each copy. Filters are not pushed through a generator.
    """
    return F.explode(F.array(expr))
