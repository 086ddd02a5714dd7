"""Change tracking: merge change logs, rollback, and SCD Type 2 version history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.functions.clock import timestamp_literal
from keelsync.functions.predicates import is_complete
from keelsync.layout import Layout
from keelsync.operators.merge import (
    differs,
    exists,
    get_latest_per_key,
    new,
    old,
    join_old_and_new,
    upsert,
)
from keelsync.operators.ordering import SlicedOrder, following, previous, row_number


def change_log(target: DataFrame, changes: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per incoming row, with before and after values as `old_*` and `new_*`.

    `change_kind` is 'insert' for a new key, 'update' if its content differs, 'touch' if only its
    watermark differs, and 'none' otherwise.
    """
    change_kind = (
        F.when(~exists(old), "insert")
        .when(differs(layout.content_columns), "update")
        .when(differs(layout.value_columns), "touch")
        .otherwise("none")
    )
    matched_df = target.join(changes.select(layout.key), layout.key, "left_semi")
    return join_old_and_new(matched_df, changes, layout.key, "right").select(
        new(layout.key).alias(layout.key),
        change_kind.alias("change_kind"),
        *(old(name).alias(f"old_{name}") for name in layout.value_columns),
        *(new(name).alias(f"new_{name}") for name in layout.value_columns),
    )


def find_keys_changed_since(
    current_df: DataFrame, log_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the keys in a `change_log` whose current rows no longer match the `new_*` values."""
    logged_values_df = _select_logged_values(log_df, layout, "new")
    matched_df = current_df.join(log_df.select(layout.key), layout.key, "left_semi")
    joined_df = join_old_and_new(matched_df, logged_values_df, layout.key, "right")
    return joined_df.filter(differs(layout.columns)).select(new(layout.key))


def roll_back_changes(
    merged_df: DataFrame, log_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the table as it was before the merge recorded in a `change_log`."""
    is_insert = F.col("change_kind") == "insert"
    old_values_df = _select_logged_values(log_df.filter(~is_insert), layout, "old")
    without_inserts_df = merged_df.join(
        log_df.filter(is_insert), layout.key, "left_anti"
    )
    return upsert(without_inserts_df, old_values_df, layout.key).select(
        *merged_df.columns
    )


def build_version_history(
    records_df: DataFrame, layout: Layout, tie_breakers: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid over [`valid_from`, `valid_to`).

    Complete records are deduplicated by key and watermark, keeping the one with the greatest
    `tie_breakers` values. A record with the same content as the previous one adds no new version.
    """
    key, watermark = layout.key, layout.watermark
    complete_df = records_df.filter(is_complete(layout)).select(
        *layout.columns, *tie_breakers
    )
    order = SlicedOrder(records_df, [watermark], [key])
    deduplicated_df = order.with_slice(
        get_latest_per_key(complete_df, [key, watermark], tie_breakers)
    )

    content = F.struct(*layout.content_columns)
    changes = order.measure(deduplicated_df, before=previous(content))
    changes = changes.filter(~content.eqNullSafe(F.col("before")))
    versions_df = order.measure_again(
        changes, version_no=row_number(), valid_to=following(F.col(watermark))
    )
    return versions_df.select(
        key,
        "version_no",
        *layout.content_columns,
        F.col(watermark).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_snapshot_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows from `build_version_history` valid at `as_of`, at most one per key."""
    is_expired = ~F.col("is_current") & (F.col("valid_to") <= timestamp_literal(as_of))
    return versions_df.filter(
        (F.col("valid_from") <= timestamp_literal(as_of)) & ~is_expired
    )


def _select_logged_values(log_df: DataFrame, layout: Layout, prefix: str) -> DataFrame:
    value_columns = (
        F.col(f"{prefix}_{name}").alias(name) for name in layout.value_columns
    )
    return log_df.select(layout.key, *value_columns)
