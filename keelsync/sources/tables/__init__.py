"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes it first, so a failed write loses the table. Here each write
is a regular Spark write to a new version folder, `table_version=N`, and is committed by adding a
marker file. Readers never see partial writes, and an existing DataFrame keeps reading its
original snapshot. Each table supports one writer at a time.

Nothing is deleted. `unused_folders` lists what a retention job may remove.
"""

from keelsync.sources.tables.dated import DatedTable, WatermarkDatedTable, days_in
from keelsync.sources.tables.keyed import KeyedTable
from keelsync.sources.tables.plain import AppendTable, CsvTable, SnapshotTable
from keelsync.sources.tables.versioned import Notes

__all__ = [
    "AppendTable",
    "CsvTable",
    "DatedTable",
    "KeyedTable",
    "Notes",
    "SnapshotTable",
    "WatermarkDatedTable",
    "days_in",
]
