"""Tests for sliced windows and skew-resistant joins against plain Python reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keelsync.operators import ordering
from keelsync.operators.joins import adaptive_lookup_join, forward_asof_join
from keelsync.operators.ordering import SLICE, SlicedOrder
from keelsync.operators.pivots import MAX_PIVOTS, SORT_KEY, Pivots
from keelsync.session import create_local_dataframe
from tests.comparing import collect_sorted_rows, collect_sorted_values

SCHEMA = "grp string, place int, value int"


def generate_skewed_rows(count: int) -> list[tuple]:
    choice = random.Random(count).choice
    groups = ["hot"] * 6 + [None, "", *"abcdef"]
    return [
        (choice(groups), position, choice([None, None, choice(range(-9, 9))]))
        for position in range(count)
    ]


def all_measures() -> dict[str, ordering.WindowMeasure]:
    value = F.col("value")
    return {
        "number": ordering.row_number(),
        "size": ordering.group_size(),
        "sum_before": ordering.sum_before(value),
        "max_before": ordering.max_before(value),
        "previous": ordering.previous(value),
        "following": ordering.following(value),
        "least": ordering.aggregate_over_group(F.min, value),
    }


def compute_expected_measures(rows: list[tuple], is_grouped: bool) -> dict[int, tuple]:
    def get_group_key(row):
        return repr(row[0]) if is_grouped else ""

    expected = {}
    for _, group_rows in groupby(sorted(rows, key=get_group_key), get_group_key):
        group_rows = list(group_rows)
        values = [row[2] for row in group_rows]
        for index, (_, position, _) in enumerate(group_rows):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            expected[position] = (
                index + 1,
                len(group_rows),
                sum(preceding),
                max(preceding, default=None),
                preceding[-1] if preceding else None,
                following[0] if following else None,
                min((value for value in values if value is not None), default=None),
            )
    return expected


def collect_measures_by_place(measures_df) -> dict[int, tuple]:
    return {row.place: tuple(row)[3:] for row in measures_df.collect()}


@pytest.mark.parametrize("group_by", [[], ["grp"]])
@pytest.mark.parametrize("count", [0, 1, 7, 600])
def test_measures_match_standard_window_results(spark, count, group_by):
    rows = generate_skewed_rows(count)
    df = create_local_dataframe(spark, rows, SCHEMA).repartition(5)
    measures_df = ordering.with_window_measures(
        df, ["place"], group_by, **all_measures()
    )
    assert collect_measures_by_place(measures_df) == compute_expected_measures(
        rows, bool(group_by)
    )


def test_pivots_from_unrelated_rows_do_not_affect_results(spark):
    rows = generate_skewed_rows(300)
    unrelated_df = create_local_dataframe(
        spark, [("hot", 5, 0), ("hot", 5, 0), (None, 150, 0), ("z", 0, 0)], SCHEMA
    )
    sliced_order = SlicedOrder(unrelated_df, ["place"], ["grp"])
    measures_df = sliced_order.measure(
        create_local_dataframe(spark, rows, SCHEMA), **all_measures()
    )
    assert collect_measures_by_place(measures_df) == compute_expected_measures(
        rows, is_grouped=True
    )


def test_skewed_group_with_tied_scores_is_split_into_balanced_slices(spark):
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(60_000).withColumns(
        {
            name: F.when(is_hot_key, 0).otherwise(F.col("id") % 100)
            for name in ("grp", "score")
        }
    )
    sliced_df = SlicedOrder(df, ["score", "id"], ["grp"]).with_slice(df)
    slice_sizes = collect_sorted_values(sliced_df.groupBy(SLICE).count(), "count")
    assert len(slice_sizes) >= min(spark.sparkContext.defaultParallelism, 12)
    assert max(slice_sizes) < 2 * 60_000 / len(slice_sizes)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5_000])
def test_locate_counts_pivots_below_each_row(spark, count):
    pivots = Pivots.of_all(spark.range(0, 2 * count, 2).toDF(SORT_KEY))
    located_df = pivots.locate(spark.range(-1, 2 * count + 1).toDF(SORT_KEY), "below")
    assert collect_sorted_rows(located_df) == [
        (n, (n + 1) // 2) for n in range(-1, 2 * count + 1)
    ]


def test_filter_is_not_pushed_into_max_depth_pivot_search(spark):
    pivots = Pivots.of_all(spark.range(MAX_PIVOTS).toDF(SORT_KEY))
    located_df = pivots.locate(spark.range(20_000).toDF(SORT_KEY), "below")
    assert collect_sorted_values(located_df.filter("below = 12345"), SORT_KEY) == [
        12_345
    ]


def test_trailing_values_span_block_boundaries(spark):
    df = spark.range(1, 9_001).withColumn("grp", F.lit("a"))
    trailing_df = ordering.with_trailing_values(
        df, ["grp"], "id", F.col("id"), 3, "before"
    )
    expected = [(n, list(range(max(n - 3, 1), n))) for n in range(1, 9_001)]
    assert collect_sorted_rows(trailing_df, "id", "before") == expected


@pytest.mark.parametrize("max_inline_marks", [100, 2], ids=["searched", "sorted"])
def test_forward_asof_join_matches_nearest_key_at_or_above(spark, max_inline_marks):
    right_keys = [3, 4, 40, 77]
    right_df = create_local_dataframe(
        spark, [(key, f"mark {key}") for key in right_keys], "at long, name string"
    )
    joined_df = forward_asof_join(
        spark.range(100), F.col("id"), right_df, F.col("at"), "mark", max_inline_marks
    )
    assert joined_df.columns == ["id", "mark"]
    assert collect_sorted_rows(joined_df, "id", "mark.name") == [
        (n, next((f"mark {key}" for key in right_keys if key >= n), None))
        for n in range(100)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [4, 3], ids=["broadcast", "salted"])
def test_adaptive_lookup_join_matches_left_join(spark, max_broadcast_rows):
    df = create_local_dataframe(spark, generate_skewed_rows(300), SCHEMA)
    lookup_rows = [("hot", 1), ("a", 2), (None, 3), ("unused", 4)]
    lookup_df = create_local_dataframe(spark, lookup_rows, "grp string, n int")
    joined_df = adaptive_lookup_join(
        df, lookup_df, ["grp"], "place", max_broadcast_rows
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "grp", "left")
    )
