"""Landing zones, where producers write files for streaming ingestion."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from keelsync.sources.exports import parse_export_lines, write_numbered_files
from keelsync.sources.folders import Folder, ScratchFolder

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


class Landing:
    """Parquet files with a declared schema, in a folder or its subfolders.

    A micro-batch reads all unprocessed files, or the oldest up to `max_bytes_per_batch` if set.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        max_bytes_per_batch: int | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.max_bytes_per_batch = max_bytes_per_batch

    def land(self, df: DataFrame) -> None:
        """Append files with no ordering guarantee."""
        df.write.mode("append").parquet(self.folder.path)

    def land_in_order(
        self, df: DataFrame, order_by: Sequence[str], file_rows: int = 0
    ) -> None:
        """Append files range-partitioned by `order_by`, with at most `file_rows` rows each if set.

        The files are published atomically. Their names and modification times increase in sort
        order and follow those of earlier deliveries, so a micro-batch can end after any file.
        """
        temp_folder = ScratchFolder(self.folder, "_draft")
        df.orderBy(*order_by).write.option("maxRecordsPerFile", file_rows).parquet(
            temp_folder.path, mode="append"
        )
        last_delivery = self.folder.last_match("through-*") or "through-0"
        mtime_ms = max(
            time.time_ns() // 1_000_000, int(last_delivery.removeprefix("through-"))
        )
        for name in sorted(temp_folder.glob("part-*"), key=_parse_part_file_name):
            mtime_ms += 1
            temp_folder.stamp(name, f"{mtime_ms}.parquet", mtime_ms)
        temp_folder.keep_as(self.folder / f"through-{mtime_ms}")

    def stream(self) -> DataFrame:
        return self._reader().parquet(self.folder.path)

    def _reader(self) -> DataStreamReader:
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **_RECURSIVE_READ_OPTIONS
        )
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader


class ExportLandingZone(Landing):
    """A landing zone for export lines, in plain text files or numbered files written by `land`."""

    def __init__(self, folder: Folder, max_bytes_per_batch: int | None = None):
        super().__init__(folder, "value string", max_bytes_per_batch)

    def land(self, df: DataFrame) -> None:
        write_numbered_files(df, self.folder)

    def read(self) -> DataFrame:
        return parse_export_lines(
            self.folder.spark.read.text(self.folder.path, **_RECURSIVE_READ_OPTIONS)
        )

    def stream(self) -> DataFrame:
        return parse_export_lines(self._reader().text(self.folder.path))


def _parse_part_file_name(file_name: str) -> tuple[int, int]:
    """Parse the task ID and per-task file index from a name like part-<task>-<id>-c<index>."""
    _, task_id, *_, file_index = file_name.split(".")[0].split("-")
    return int(task_id), int(file_index.removeprefix("c"))
