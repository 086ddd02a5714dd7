"""Tables without a key: full snapshots and append-only tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from keelsync.sources.tables.versioned import VersionedTable


class SnapshotTable(VersionedTable):
    """A table that is fully replaced on each write."""

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Commit `df` as the new snapshot and return the stored rows."""
        return self._write(self._state(), df, notes, partition_by=partition_by)

    def location(self) -> str:
        """Return the URI of the current snapshot's folder."""
        (part,) = self._state().parts
        return (self.folder / part).uri()


class CsvTable(SnapshotTable):
    """A CSV snapshot with a header, for consumers outside Spark. Text is preserved exactly."""

    file_format = "csv"
    file_options = {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, skipping a replayed batch whose `batch_id` matches the last one appended."""
        self._append(df, batch_id)

    def compact(self) -> None:
        """Compact all appended data into one folder."""
        state = self._state()
        self._write(state, self._read(state, state.parts), {})
