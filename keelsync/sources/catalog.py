"""Sync destinations in the Spark catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.layout import Layout
from keelsync.operators import merge
from keelsync.operators.quality import QualityReport, enforce_quality_gate
from keelsync.sources.folders import Folder
from keelsync.sources.jdbc import check_names
from keelsync.sources.tables import SnapshotTable


@dataclass(frozen=True)
class CatalogTable:
    """A table whose format, such as Iceberg or Delta Lake, supports MERGE INTO.

    For plain Parquet, which does not, use a `KeyedTable` or a `RepointedTable`.
    """

    spark: SparkSession
    name: str
    key: str
    table_format: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df`, and its namespace if needed. Return False if it exists."""
        is_absent = not self.spark.catalog.tableExists(self.name)
        if is_absent:
            _ensure_namespace(self.spark, self.name)
            df.writeTo(self.name).using(self.table_format).create()
        return is_absent

    def upsert(self, changes: DataFrame, update: Sequence[str] | None = None) -> None:
        """Upsert by key, overwriting the `update` columns (default: all in `changes`) on match."""
        values = {name: F.col(f"changes.{name}") for name in changes.columns}
        merge_condition = F.col(f"{self.name}.{self.key}") == values[self.key]
        writer = changes.alias("changes").mergeInto(self.name, merge_condition)
        if updates := {
            name: values[name] for name in merge.resolve_update_columns(changes, update)
        }:
            writer = writer.whenMatched().update(updates)
        writer.whenNotMatched().insert(values).merge()

    def check(self, layout: Layout) -> QualityReport:
        return enforce_quality_gate(self.read(), layout)


class RepointedTable:
    """A plain Parquet table in the session catalog, readable by name from any tool.

    Each merge writes a full snapshot under `folder` and then updates the table location. This
    suits infrequent, large loads; for frequent small ones use a `KeyedTable` or a `CatalogTable`.

    Disable `may_be_skewed` if the table is written only by validated loads with unique keys.
    A large merge then scans the target and the changes once each.
    """

    def __init__(self, folder: Folder, name: str, key: str, may_be_skewed: bool = True):
        check_names(*name.split("."))
        self.spark = folder.spark
        self.name = name
        self.key = key
        self.may_be_skewed = may_be_skewed
        self.copies = SnapshotTable(folder)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df`, and its namespace if needed. Return False if it exists."""
        is_absent = not self.spark.catalog.tableExists(self.name)
        if is_absent:
            check_names(*df.columns)
            _ensure_namespace(self.spark, self.name)
            schema = self.copies.replace(df).schema
            self.spark.catalog.createTable(
                self.name, self.copies.location(), "parquet", schema
            )
        return is_absent

    def upsert(self, changes: DataFrame, update: Sequence[str] | None = None) -> None:
        """Upsert by key, overwriting the `update` columns (default: all in `changes`) on match."""
        target = self.read()
        if unknown_columns := set(changes.columns) - set(target.columns):
            raise ValueError(f"{self.name} lacks the columns {sorted(unknown_columns)}")
        merged = merge.upsert(
            target, changes, self.key, update, may_be_skewed=self.may_be_skewed
        )
        self.copies.replace(merged.drop(merge.ACTION))
        set_location_sql = f"ALTER TABLE {self.name} SET LOCATION {{location}}"
        self.spark.sql(set_location_sql, location=self.copies.location())

    def check(self, layout: Layout) -> QualityReport:
        return enforce_quality_gate(self.read(), layout)


def _ensure_namespace(spark: SparkSession, table_name: str) -> None:
    if namespace := table_name.rpartition(".")[0]:
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
