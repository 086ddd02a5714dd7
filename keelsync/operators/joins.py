"""Lookup joins that stay evenly distributed when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.operators.ordering import following, with_window_measures
from keelsync.operators.pivots import MAX_PIVOTS, SORT_KEY, Pivots
from keelsync.session import estimated_bytes, fits_broadcast, materialize

_MIN_SALT_BUCKETS = 256
_MAX_BROADCAST_ROWS = 500_000
_MAX_HASHED_BYTES_PER_TASK = 32 * 2**20


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join `df` to a lookup table with unique keys, salting the join key to mitigate skew.

    `spread_by` is a column that varies within a key. Each lookup row is replicated only for the
    salt values that occur with its key, so keys with few rows are not replicated unnecessarily.
    """
    num_salt_buckets = max(
        _MIN_SALT_BUCKETS, df.sparkSession.sparkContext.defaultParallelism
    )
    salted_key = [*on, "_salt"]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salt_buckets))
    )
    salted_lookup_df = (
        salted_df.select(*salted_key).distinct().join(lookup_df, list(on))
    )
    return _restore_column_order(
        df, salted_df.join(salted_lookup_df, salted_key, "left").drop("_salt")
    )


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    max_broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join with a broadcast if the lookup table is small, otherwise with `salted_lookup_join`.

    `lookup_df` should be materialized and have only a few narrow columns.
    """
    if lookup_df.count() > max_broadcast_rows:
        return salted_lookup_join(df, lookup_df, on, spread_by)
    return _restore_column_order(df, df.join(F.broadcast(lookup_df), list(on), "left"))


def semi_join_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is in `filter_df`.

    Key-only data compresses so well that Spark assigns many millions of keys to one task. With a
    shuffle hash join, each task holds only its partition of the filter keys and streams `df`
    without sorting. A hash table cannot spill, so larger partitions fall back to a sort-merge join.
    """
    keys_df = filter_df.select(key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark underestimates key-only data, and an abandoned broadcast would become a sort-merge join.
    if (
        not fits_broadcast(filter_df)
        and estimated_bytes(keys_df) <= num_partitions * _MAX_HASHED_BYTES_PER_TASK
    ):
        keys_df = keys_df.hint("shuffle_hash")
    return df.join(keys_df, key, "left_semi")


def forward_asof_join(
    left_df: DataFrame,
    left_key: Column,
    right_df: DataFrame,
    right_key: Column,
    output_col: str,
    max_inline_rows: int = MAX_PIVOTS,
) -> DataFrame:
    """Add the first right row at or after each left row's key as a struct, or null if none exists.

    Right keys must be unique. A small right side is inlined in the plan and searched without a
    shuffle. If it has more than `max_inline_rows` rows, the two sides are unioned and sorted.
    """
    keyed_df = left_df.withColumn(SORT_KEY, left_key)
    right_df = right_df.select(
        right_key.alias(SORT_KEY), F.struct("*").alias(output_col)
    )
    pivots = Pivots.of_all(right_df, max_inline_rows)
    if pivots is not None:
        indexed_df = pivots.locate(keyed_df, output_col)
        return indexed_df.withColumn(
            output_col, pivots.at(F.col(output_col))[output_col]
        ).drop(SORT_KEY)

    union_df = keyed_df.unionByName(
        materialize(right_df), allowMissingColumns=True
    ).withColumnsRenamed({SORT_KEY: "_at", output_col: "_mark"})
    matched_df = with_window_measures(
        union_df,
        ["_at", F.isnotnull("_mark")],
        **{output_col: following(F.col("_mark"))},
    )
    return matched_df.filter(F.isnull("_mark")).drop("_at", "_mark")


def _restore_column_order(original_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    """Restore the original column order after a join moves the join keys to the front."""
    return joined_df.select(*dict.fromkeys(original_df.columns + joined_df.columns))
