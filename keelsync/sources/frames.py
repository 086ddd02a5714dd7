"""Sync sources that Spark scans directly: Parquet folders, catalog tables or any DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.functions.clock import date_of
from keelsync.functions.predicates import is_between
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.extract import find_batch_end, likely_bound, find_nth_cursor
from keelsync.sources.staging import Materializer, unheld


@dataclass(frozen=True)
class FrameSource:
    """A DataFrame source that calls `read` on every run to get the current data.

    Parquet statistics do not enable file skipping on TIMESTAMP_NTZ columns. If the source is
    partitioned by watermark date, pass that column as `date_column` to prune older partitions.
    """

    read: Callable[[], DataFrame]
    date_column: str | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(lambda: df)

    @classmethod
    def parquet(
        cls, spark: SparkSession, path: str, date_column: str | None = None
    ) -> Self:
        return cls(lambda: spark.read.parquet(path), date_column)

    @classmethod
    def catalog(
        cls, spark: SparkSession, table: str, date_column: str | None = None
    ) -> Self:
        def read() -> DataFrame:
            spark.catalog.refreshTable(table)
            return spark.table(table)

        return cls(read, date_column)

    def between(self, layout: Layout, start: Cursor, end: Cursor | None) -> DataFrame:
        return self._cut(self.read(), layout, start, end)

    def extract(
        self,
        layout: Layout,
        cursor: Cursor,
        batch_size: int | None,
        start: Cursor,
        materialize: Materializer = unheld,
    ) -> DataFrame:
        """Scan once to estimate an upper bound, then again to read rows and find the batch end."""
        df = self.read()
        pending = self._cut(df, layout, cursor, None)
        upper_bound = likely_bound(pending, layout, cursor, batch_size)
        candidates = materialize(self._cut(df, layout, start, upper_bound))
        end = find_nth_cursor(candidates, layout, cursor, batch_size)
        if end is None and upper_bound is not None:
            return materialize(
                self._cut(
                    df,
                    layout,
                    start,
                    find_batch_end(pending, layout, cursor, batch_size),
                )
            )
        return candidates.filter(is_between(Cursor(), end, layout))

    def _cut(
        self, df: DataFrame, layout: Layout, start: Cursor, end: Cursor | None
    ) -> DataFrame:
        if self.date_column and start.watermark is not None:
            df = df.filter(
                F.col(self.date_column) >= date_of(start.literals(layout)[0])
            )
        if self.date_column and end is not None:
            df = df.filter(F.col(self.date_column) <= date_of(end.literals(layout)[0]))
        return project(df, layout).filter(is_between(start, end, layout))
