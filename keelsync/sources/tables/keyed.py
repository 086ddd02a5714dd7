"""A Parquet table that supports upserts by key."""

from collections.abc import Callable, Sequence
from posixpath import basename
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.layout import Layout
from keelsync.operators import merge
from keelsync.operators.joins import semi_join_keys
from keelsync.operators.quality import QualityReport, enforce_quality_gate
from keelsync.session import fits_broadcast
from keelsync.sources.folders import Folder
from keelsync.sources.tables.versioned import Check, TableState, VersionedTable

_SMALL_FILE_BYTES = 16 * 2**20


class KeyedTable(VersionedTable):
    """A table range-partitioned by key into files of at most `file_rows` rows.

    Merges are copy-on-write: only files with matching keys are rewritten. Reads are plain scans.
    """

    part_pattern = "/part-*"

    def __init__(self, folder: Folder, key: str, file_rows: int = 2_000_000):
        super().__init__(folder)
        self.key, self.file_rows = key, file_rows
        self.file_options = {"maxRecordsPerFile": str(file_rows)}

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df` if it does not exist. Return whether it was created."""
        if not (state := self._state()).version:
            self._write(state, self._in_key_ranges(df), {})
        return not state.version

    def replace(self, df: DataFrame, check: Check | None = None, **notes: Any) -> None:
        """Write a full snapshot and commit it unless `check` raises."""
        self._write(self._state(), self._in_key_ranges(df), notes, check=check)

    def upsert(
        self,
        changes: DataFrame,
        update: Sequence[str] | None = None,
        only_if: Column | None = None,
    ) -> DataFrame:
        """Apply `changes` using `merge.upsert`, adding any new columns to the table schema.

        `changes` is evaluated more than once and must be deterministic. Returns the inserted and
        updated rows with their `merge.ACTION`.
        """
        state = self._state()
        files, is_skewed = self._files_with(state, changes)
        target = self._rows_in(state, files)
        merged = merge.upsert(
            target, changes, self.key, update, only_if, may_be_skewed=is_skewed
        )
        # Broadcasting the changes preserves the target's key ranges, so no shuffle is needed.
        partitioned = merged if fits_broadcast(changes) else self._in_key_ranges(merged)
        written = self._replace_files(state, files, partitioned)
        return written.filter(F.col(merge.ACTION).isin(merge.INSERTED, merge.UPDATED))

    def revise(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files containing any of `keys`, applying `transform` to all their rows."""
        state = self._state()
        files, _ = self._files_with(state, keys)
        transformed = transform(self._rows_in(state, files))
        self._replace_files(state, files, self._in_key_ranges(transformed))

    def compact(self) -> None:
        """Compact the small files produced by merges that insert new keys."""
        state = self._state()
        file_stats = self._keys_by_file(state).groupBy("_file", "_bytes").count()
        is_large = (2 * F.col("count") >= self.file_rows) | (
            F.col("_bytes") >= _SMALL_FILE_BYTES
        )
        large_files = {file for file, *_ in file_stats.filter(is_large).collect()}
        if len(small_files := set(map(basename, state.parts)) - large_files) > 1:
            self._replace_files(
                state,
                small_files,
                self._in_key_ranges(self._rows_in(state, small_files)),
            )

    def check(self, layout: Layout) -> QualityReport:
        return enforce_quality_gate(self.read(), layout)

    def size_and_skew(self) -> tuple[int, bool]:
        """Return the row count and whether any file consists of a single duplicated key."""
        row_count = F.count("*")
        is_skewed = (row_count > 1) & F.min(self.key).eqNullSafe(F.max(self.key))
        file_stats = (
            self._keys_by_file(self._state())
            .groupBy("_file")
            .agg(row_count, is_skewed)
            .collect()
        )
        return sum(count for _, count, _ in file_stats), any(
            skewed for *_, skewed in file_stats
        )

    def _keys_by_file(self, state: TableState) -> DataFrame:
        file_name = F.col("_metadata.file_name").alias("_file")
        file_size = F.col("_metadata.file_size").alias("_bytes")
        return self._read(state, state.parts).select(self.key, file_name, file_size)

    def _files_with(self, state: TableState, keys: DataFrame) -> tuple[set[str], bool]:
        """Return the files matching `keys`, and whether any file's matches are mostly duplicates.

        Files are range-partitioned, so a key spanning more than two files fills at least one. That
        file is either detected here as skewed or left untouched by the merge.
        """
        matched = semi_join_keys(self._keys_by_file(state), keys, self.key)
        is_skewed = F.count("*") > 2 * F.approx_count_distinct(self.key)
        skew_by_file = dict(matched.groupBy("_file").agg(is_skewed).collect())
        return set(skew_by_file), any(skew_by_file.values())

    def _rows_in(self, state: TableState, files: set[str]) -> DataFrame:
        parts = [part for part in state.parts if basename(part) in files]
        salt = (
            F.xxhash64("_metadata.file_name", "_metadata.row_index")
            if parts
            else F.lit(0)
        )
        return self._read(state, parts).withColumn("_origin", salt)

    def _replace_files(
        self, state: TableState, files: set[str], df: DataFrame
    ) -> DataFrame:
        retained_parts = [part for part in state.parts if basename(part) not in files]
        df = df.drop("_origin")
        schema = df.drop(merge.ACTION).schema
        return self._write(state, df, {"schema": schema.jsonValue()}, retained_parts)

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by key, salting with `_origin` so skewed keys can be split."""
        if "_origin" not in df.columns:
            df = df.withColumn("_origin", F.spark_partition_id())
        partitioned = df.repartitionByRange(self.key, "_origin").sortWithinPartitions(
            self.key
        )
        return partitioned.drop("_origin")
