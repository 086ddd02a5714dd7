"""Base class for tables stored as version directories, each committed by a metadata file."""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keelsync.session import create_local_dataframe
from keelsync.sources.folders import Folder

_VERSION_COLUMN = "table_version"

# The start marker is written first and reserves the version number. The commit marker is written
# last, makes the version visible to readers and holds its metadata.
_STARTED_MARKER = "_STARTED"
_COMMITTED_MARKER = "_COMMITTED"

Notes = dict[str, Any]
Check = Callable[[DataFrame], object]


class TableState(NamedTuple):
    """The latest committed version (0 if none), its metadata, and the latest started version."""

    version: int
    notes: Notes
    last_started: int

    @property
    def parts(self) -> list[str]:
        """The table's data directories or files, relative to the table root."""
        return self.notes.get("parts", [])


class Changes(NamedTuple):
    """Row changes up to `version`. A row rewritten unchanged appears as both removed and added."""

    removed: DataFrame
    added: DataFrame
    version: int


class VersionedTable:
    """A directory of table versions. Each operation works from a single `TableState` snapshot."""

    file_format = "parquet"
    file_options: Mapping[str, str] = {}
    # Glob suffix for a version's independently replaceable parts. Defaults to one part per version.
    part_pattern = ""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        return self._state().version > 0

    def read(self) -> DataFrame:
        state = self._state()
        return self._read(state, state.parts)

    def notes(self) -> Notes:
        """Return the metadata. Entries are committed with the data and persist until overwritten."""
        return self._state().notes

    def changes_since(self, version: int) -> Changes:
        """Return the rows of parts removed and added since `version`, where 0 is the empty table."""
        state = self._state()
        old_parts = set(self._notes_of(version)["parts"] if version else ())
        removed = sorted(old_parts - set(state.parts))
        added = sorted(set(state.parts) - old_parts)
        return Changes(
            self._read(state, removed), self._read(state, added), state.version
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and aborted writes, which new reads no longer need."""
        state = self._state()
        used = set(map(_parse_version, state.parts))
        started = map(_parse_version, self.folder.glob(f"{_VERSION_COLUMN}=*"))
        return [
            self._at(n).path for n in started if n < state.version and n not in used
        ]

    def _state(self) -> TableState:
        last_started = 0
        for version in map(
            _parse_version, self.folder.matches_from_last(f"{_VERSION_COLUMN}=*")
        ):
            last_started = last_started or version
            if self._at(version).has(_COMMITTED_MARKER):
                return TableState(version, self._notes_of(version), last_started)
        return TableState(0, {}, last_started)

    def _notes_of(self, version: int) -> Notes:
        return json.loads(self._at(version).read_text(_COMMITTED_MARKER))

    def _read(self, state: TableState, parts: Sequence[str]) -> DataFrame:
        if not state.version:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return self._load(parts, StructType.fromJson(state.notes["schema"]))

    def _write(
        self,
        state: TableState,
        rows: DataFrame,
        metadata: Notes | Callable[[DataFrame], Notes],
        retained_parts: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Commit `retained_parts` and `rows`, unless `check` raises on the written data.

        Returns the new rows as read back from storage.
        """
        version = state.last_started + 1
        version_dir = self._at(version)
        version_dir.create_text(_STARTED_MARKER, "")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer = writer.format(self.file_format).options(**self.file_options)
        writer.mode("append").partitionBy(*partition_by).save(version_dir.path)

        new_parts = self.folder.glob(_folder_name(version) + self.part_pattern)
        written_df = self._load(new_parts, rows.schema)
        if check is not None:
            check(written_df)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "parts": [*retained_parts, *new_parts],
        }
        commit = (
            state.notes
            | manifest
            | (metadata(written_df) if callable(metadata) else metadata)
        )
        if self._was_overtaken(state):
            raise FileExistsError(
                f"a second writer has changed {self.folder.path} meanwhile"
            )
        version_dir.create_text(_COMMITTED_MARKER, json.dumps(commit))
        return written_df

    def _append(
        self,
        rows: DataFrame,
        batch_id: str | None,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        """Append rows, skipping a replayed batch whose `batch_id` matches the last one committed."""
        state = self._state()
        if batch_id is None or state.notes.get("batch_id") != batch_id:
            metadata |= {"batch_id": batch_id} if batch_id else {}
            self._write(state, rows, metadata, state.parts, partition_by)

    def _was_overtaken(self, state: TableState) -> bool:
        for version in count(state.version + 1):
            if self._at(version).has(_COMMITTED_MARKER):
                return True
            if version > state.last_started and not self._at(version).has(
                _STARTED_MARKER
            ):
                return False

    def _at(self, version: int) -> Folder:
        return self.folder / _folder_name(version)

    def _load(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.folder.spark, [], schema.toNullable())
        reader = self.folder.spark.read.options(
            basePath=self.folder.path, **self.file_options
        )
        paths = [f"{self.folder.path}/{part}" for part in parts]
        # Spark adds the version as a column, and moves partition columns to the end.
        return reader.load(paths, self.file_format, schema).select(*schema.names)


def _folder_name(version: int) -> str:
    return f"{_VERSION_COLUMN}={version:08d}"


def _parse_version(path: str) -> int:
    """Parse the version number from a path relative to the table root."""
    return int(path.split("/")[0].removeprefix(f"{_VERSION_COLUMN}="))
