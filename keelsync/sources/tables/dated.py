"""Date-partitioned tables."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from keelsync.functions.clock import date_of
from keelsync.layout import Layout
from keelsync.operators import merge
from keelsync.operators.quality import QualityReport, enforce_quality_gate
from keelsync.sources.folders import Folder
from keelsync.sources.tables.versioned import Check, TableState, VersionedTable

# Spark's folder name for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# A partition value, as a date or its Spark string representation.
Day = date | str | None


class DatedTable(VersionedTable):
    """A date-partitioned table. Reads and writes can be limited to specific partitions."""

    def __init__(self, folder: Folder, date_column: str):
        super().__init__(folder)
        self.date_column = date_column
        self.part_pattern = f"/{date_column}=*"

    def read_dates(self, days: Collection[Day]) -> DataFrame:
        """Read the partitions for `days` without listing files in other partitions."""
        state = self._state()
        return self._read(state, self._parts_of(state, days))

    def append(
        self, rows: DataFrame, batch_id: str | None = None, **notes: Any
    ) -> None:
        """Append rows, skipping a replayed batch whose `batch_id` matches the last one appended."""
        self._append(self._balanced(rows), batch_id, [self.date_column], **notes)

    def replace_dates(
        self,
        days: Collection[Day],
        rows: DataFrame,
        check: Check | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions for `days` with `rows`."""
        self._replace_dates(self._state(), days, rows, check, **notes)

    def _replace_dates(
        self,
        state: TableState,
        days: Collection[Day],
        rows: DataFrame,
        check: Check | None = None,
        **notes: Any,
    ) -> None:
        retained_parts = sorted(
            set(state.parts).difference(self._parts_of(state, days))
        )
        self._write(
            state,
            self._balanced(rows),
            notes,
            retained_parts,
            [self.date_column],
            check,
        )

    def _parts_of(self, state: TableState, days: Collection[Day]) -> list[str]:
        partition_names = {f"{self.date_column}={day or _NULL_FOLDER}" for day in days}
        return [part for part in state.parts if part.split("/")[-1] in partition_names]

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files and split skewed partitions."""
        return rows.hint("rebalance", self.date_column)


class WatermarkDatedTable(DatedTable):
    """A sync destination partitioned by watermark date."""

    def __init__(
        self, folder: Folder, layout: Layout, date_column: str = "updated_date"
    ):
        super().__init__(folder, date_column)
        self.layout = layout

    def with_date(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.date_column, date_of(self.layout.watermark))

    def create_if_absent(self, rows: DataFrame) -> bool:
        """Create the table from `rows` if it does not exist. Return whether it was created."""
        is_absent = not self.exists()
        if is_absent:
            self.append(self.with_date(rows))
        return is_absent

    def upsert(self, changes: DataFrame, update: Sequence[str] | None = None) -> None:
        """Upsert by key, rewriting only the partitions that receive rows or contain matched keys.

        An update can move a row to a later date, so all partitions are scanned for matching keys.
        """
        key = self.layout.key
        state = self._state()
        changes = self.with_date(changes)
        matched = self._read(state, state.parts).join(
            changes.select(key), key, "left_semi"
        )
        affected_days = days_in(
            matched.select(self.date_column).union(changes.select(self.date_column))
        )
        target = self._read(state, self._parts_of(state, affected_days))
        merged = merge.upsert(target, changes, key, update).drop(merge.ACTION)
        self._replace_dates(state, affected_days, self.with_date(merged))

    def check(self, layout: Layout) -> QualityReport:
        return enforce_quality_gate(self.read(), layout)


def days_in(dates: DataFrame) -> set[str | None]:
    """Collect the distinct values of a single date column. Low cardinality makes this safe."""
    (column,) = dates.columns
    return {
        day
        for (day,) in dates.distinct().select(dates[column].cast("string")).collect()
    }
