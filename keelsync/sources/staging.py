"""The staging area, where a batch is materialized between extraction and merge."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keelsync.sources.folders import Folder, ScratchFolder

# Marker file that indicates a batch is complete and stores its schema.
_STAGED_MARKER = "_STAGED"

# A function that materializes a DataFrame, such as `StagingArea.replace`.
Materializer = Callable[[DataFrame], DataFrame]


def unheld(rows: DataFrame) -> DataFrame:
    return rows


class StagingArea:
    """Stores one batch at a time for a job, in the highest-numbered complete folder.

    A DataFrame rereads its source on every action, so the quality check, merge and cursor update
    could each see different rows of a live table. They all read the staged copy instead.

    A run deletes only the batches it staged itself. Batches left by a killed run are still
    superseded, and `unused_folders` lists them.
    """

    def __init__(self, state_folder: Folder, job_name: str = ""):
        self.folder = (state_folder / "staging").for_job(job_name)
        self._to_remove: ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Stage `rows`, superseding the previous batch from any run, and return the staged copy."""
        last_number = (self.folder.last_match("staged-*") or "staged-0").split("-")[1]
        batch_folder = ScratchFolder(self.folder, f"staged-{int(last_number) + 1:010d}")
        rows.write.mode("append").parquet(batch_folder.path)
        batch_folder.create_text(_STAGED_MARKER, rows.schema.json())
        if self._to_remove is not None:
            self._to_remove.discard()
        self._to_remove = batch_folder
        return self.read()

    def read(self) -> DataFrame:
        """Read the currently staged batch."""
        if not (current := self._current()):
            raise FileNotFoundError(f"nothing is staged in {self.folder.path}")
        batch_folder = self.folder / current
        schema = StructType.fromJson(json.loads(batch_folder.read_text(_STAGED_MARKER)))
        return self.folder.spark.read.schema(schema).parquet(batch_folder.path)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and abandoned batches."""
        current = self._current()
        return [
            (self.folder / name).path
            for name in self.folder.glob("*")
            if name < current
        ]

    def _current(self) -> str:
        names = self.folder.matches_from_last("staged-*")
        return next(
            (name for name in names if (self.folder / name).has(_STAGED_MARKER)), ""
        )
