"""Merging changes into a table by key."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions.predicates import any_of
from keelsync.layout import Layout
from keelsync.operators.joins import semi_join_keys
from keelsync.session import estimated_bytes, fits_broadcast

ACTION = "_action"
DELETED = "is_deleted"
INSERTED = "inserted"
UPDATED = "updated"
IGNORED = "ignored"
KEPT = "kept"

_PRESENT = "_present"
_SMALL_SHARE = 0.1


def old(name: str) -> Column:
    """Reference a column of the existing row in a merge condition or `join_old_and_new` result."""
    return F.col(f"old.`{name}`")


def new(name: str) -> Column:
    """Reference a column of the incoming row in a merge condition or `join_old_and_new` result."""
    return F.col(f"new.`{name}`")


def exists(side: Callable[[str], Column]) -> Column:
    """Check whether the `old` or `new` side of the join has a row, even an all-null one."""
    return side(_PRESENT).isNotNull()


def is_newer(*order_by: str) -> Column:
    """Merge condition: the incoming row is strictly newer than the existing row."""
    return F.struct(*map(new, order_by)) > F.struct(*map(old, order_by))


def differs(columns: Sequence[str]) -> Column:
    """Merge condition: any of `columns` differs. Comparison is null-safe and exact for strings."""
    return any_of(~old(name).eqNullSafe(new(name)) for name in columns)


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Join two tables on `key`, aliased for use with `old` and `new`. Null keys never match."""
    return (
        old_df.withColumn(_PRESENT, F.lit(True))
        .alias("old")
        .join(
            new_df.withColumn(_PRESENT, F.lit(True)).alias("new"),
            old(key) == new(key),
            how,
        )
    )


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, breaking ties arbitrarily.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key_columns)
        .agg(latest)
        .select(*key_columns, "_latest.*")
        .select(*df.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    update: Sequence[str] | None = None,
    only_if: Column | None = None,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Upsert `changes` into `target`, adding an `ACTION` column with each row's merge outcome.

    Keys in `changes` must be unique. New keys are inserted with all their values. Every matching
    target row has its `update` columns (by default, all columns of `changes`) overwritten, even
    with nulls. If `only_if` is given and not satisfied, the change is ignored instead. Other rows,
    other columns and the target's column types are preserved. If the target has the soft-delete
    flag from `mirror`, the flag is cleared on inserted and updated rows.

    A full outer join scans each of two large tables once, but cannot split a skewed partition when
    a corrupt target has many duplicates of one key. It is used only if the caller passes
    `may_be_skewed=False`. That setting never changes the result.
    """
    if DELETED in target.columns and DELETED not in changes.columns:
        changes = changes.withColumn(DELETED, F.lit(False))
        update = None if update is None else [*update, DELETED]
    resolve = partial(_resolve_merge, target, changes, update, only_if)
    target_keys_df = target.select(key)
    updates_df = changes
    if not (
        may_be_skewed or _is_small(changes, target) or fits_broadcast(target_keys_df)
    ):
        return resolve(join_old_and_new(target, changes, key, "full"))
    if not fits_broadcast(target_keys_df):
        # Filter first so only matching keys are grouped and sorted, regardless of target size.
        target_keys_df = semi_join_keys(target_keys_df, changes, key)
    elif not fits_broadcast(changes):
        # A left join cannot broadcast its left side and would otherwise shuffle the inserts too.
        updates_df = semi_join_keys(changes, target_keys_df.distinct(), key)
    inserts_df = changes.join(target_keys_df.distinct(), key, "left_anti")
    updated_target_df = resolve(join_old_and_new(target, updates_df, key, "left"))
    return updated_target_df.union(
        resolve(join_old_and_new(target.limit(0), inserts_df, key, "right"))
    )


def resolve_update_columns(
    changes: DataFrame, update: Sequence[str] | None
) -> Sequence[str]:
    """Return `update`, defaulting to all columns of `changes`. Raise if any column is missing."""
    if missing_columns := set(update or ()) - set(changes.columns):
        raise ValueError(
            f"the changes lack the columns to update: {sorted(missing_columns)}"
        )
    return changes.columns if update is None else update


def mirror(target: DataFrame, snapshot_df: DataFrame, layout: Layout) -> DataFrame:
    """Synchronize the target with a full snapshot of its source.

    Rows missing from the snapshot are soft-deleted: they keep their values and are flagged
    `is_deleted` until they reappear. `action` is 'inserted', 'updated', 'unchanged' or 'deleted'.
    """
    is_changed = differs(layout.value_columns)
    if DELETED in target.columns:
        is_changed |= old(DELETED)
    source_df = snapshot_df.select(*layout.columns)
    merged_df = _resolve_merge(
        target,
        source_df,
        None,
        is_changed,
        join_old_and_new(target, source_df, layout.key),
    )
    action = F.col(ACTION)
    return merged_df.withColumns(
        {
            DELETED: action == KEPT,
            "action": F.when(action == KEPT, "deleted")
            .when(action == IGNORED, "unchanged")
            .otherwise(action),
        }
    ).drop(ACTION)


def _is_small(changes: DataFrame, target: DataFrame) -> bool:
    """Check whether `changes` is small relative to `target` or small enough to broadcast.

    A small change set is cheap to rescan, and a left join may broadcast it at runtime.
    """
    is_relatively_small = estimated_bytes(changes) < _SMALL_SHARE * estimated_bytes(
        target
    )
    return is_relatively_small or fits_broadcast(changes)


def _resolve_merge(
    target: DataFrame,
    changes: DataFrame,
    update: Sequence[str] | None,
    only_if: Column | None,
    joined_df: DataFrame,
) -> DataFrame:
    update = resolve_update_columns(changes, update)
    should_update = exists(new) if only_if is None else exists(new) & only_if

    def merge_column(name: str) -> Column:
        if name not in changes.columns:
            return old(name)
        use_new_value = (
            (should_update | ~exists(old)) if name in update else ~exists(old)
        )
        if name not in target.columns:
            return F.when(use_new_value, new(name))
        return F.when(
            use_new_value, new(name).cast(target.schema[name].dataType)
        ).otherwise(old(name))

    action = (
        F.when(~exists(old), INSERTED)
        .when(should_update, UPDATED)
        .when(exists(new), IGNORED)
        .otherwise(KEPT)
    )
    output_columns = dict.fromkeys(target.columns + changes.columns)
    return joined_df.select(
        *(merge_column(name).alias(name) for name in output_columns),
        action.alias(ACTION),
    )
