"""Helpers that union tables so a single aggregation can replace multiple joins."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union tables by column name, prepending `label_col` to identify each row's source table."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def count_rows_per_table(
    tables: Mapping[str, DataFrame], *group_by: Column
) -> DataFrame:
    """Count rows per group, with one column per table (0 if it has no rows in the group)."""
    unioned = union_with_label(
        {name: df.select(*group_by) for name, df in tables.items()}, "_table"
    )
    counts = (F.count_if(F.col("_table") == name).alias(name) for name in tables)
    return unioned.groupBy(*unioned.columns[1:]).agg(*counts)
