"""Load data without a cursor: seed data, landed batches, change feeds and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.functions.predicates import is_complete
from keelsync.layout import Layout
from keelsync.operators import merge
from keelsync.operators.conform import ACCEPTED, conform_json, project
from keelsync.operators.joins import adaptive_lookup_join
from keelsync.operators.quality import validate_batches, enforce_quality_gate
from keelsync.session import create_local_dataframe, materialize
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable


def seed_table(table: KeyedTable, layout: Layout, seeds: DataFrame) -> DataFrame:
    """Create the table if it does not exist and upsert `seeds`, which must have unique keys.

    Idempotent: no files are rewritten if the seed rows change nothing.
    Returns one row: `rows_before`, `inserted_rows`, `changed_rows` and `rows_after`.
    """
    table.create_if_absent(
        create_local_dataframe(seeds.sparkSession, [], layout.schema)
    )
    changes = project(seeds, layout)
    is_changed = merge.differs(layout.value_columns)
    rows_before, is_skewed = table.size_and_skew()
    dry_run = merge.upsert(
        table.read(), changes, table.key, only_if=is_changed, may_be_skewed=is_skewed
    )
    action = F.col(merge.ACTION)
    inserted_count, updated_count, rows_after = dry_run.agg(
        F.count_if(action == merge.INSERTED),
        F.count_if(action == merge.UPDATED),
        F.count("*"),
    ).first()
    if inserted_count or updated_count:
        table.upsert(changes, only_if=is_changed)
    return create_local_dataframe(
        seeds.sparkSession,
        [(rows_before, inserted_count, updated_count, rows_after)],
        "rows_before bigint, inserted_rows bigint, changed_rows bigint, rows_after bigint",
    )


def load_batches(
    records: DataFrame,
    table: KeyedTable,
    layout: Layout,
    staging: StagingArea,
    batch_log: AppendTable,
) -> None:
    """Upsert multiple batches as if they were applied sequentially in ascending `batch_id` order.

    A batch that violates a constraint is rejected entirely. Because later batches overwrite earlier
    ones, the rest need only one upsert of the latest row per key, tagged with its `last_batch_id`.
    """
    staged = staging.replace(records.select("batch_id", *layout.columns))
    validation_results = materialize(validate_batches(staged, layout, "batch_id"))
    flagged = adaptive_lookup_join(
        staged, validation_results, ["batch_id"], F.struct(*layout.checked_columns)
    )
    accepted = flagged.filter(~F.col("is_refused")).select(*staged.columns)
    latest = merge.get_latest_per_key(accepted, [layout.key], ["batch_id"])
    table.upsert(latest.withColumnRenamed("batch_id", "last_batch_id"))
    batch_log.append(validation_results)


def upsert_if_newer(
    records: DataFrame,
    table: KeyedTable,
    layout: Layout,
    order_by: Sequence[str],
    quarantine: AppendTable,
    batch_id: str | None = None,
) -> DataFrame:
    """Upsert change records that may arrive out of order, without overwriting newer versions.

    For each key, the complete record with the greatest `order_by` is compared with the stored row
    on the `order_by` columns that exist in the table. Incomplete records go to `quarantine`.
    Returns the rows that were written.
    """
    quarantine.append(records.filter(~is_complete(layout)), batch_id)
    stored_columns = table.read().columns
    version_columns = [name for name in order_by if name in stored_columns]
    if not version_columns:
        raise ValueError(
            f"the table keeps none of {order_by}, so the age of its rows is unknown"
        )
    latest = merge.get_latest_per_key(
        records.filter(is_complete(layout)), [layout.key], order_by
    )
    changes = latest.select(*dict.fromkeys(layout.columns + version_columns))
    return table.upsert(changes, only_if=merge.is_newer(*version_columns))


def validate_export_lines(
    lines: DataFrame, layout: Layout, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once. Returns typed accepted rows and rejected lines with a `verdict`."""
    is_accepted = F.col("verdict") == ACCEPTED
    text_if_rejected = F.when(~is_accepted, F.col("line_text"))
    staged = staging.replace(
        conform_json(lines, layout).withColumn("line_text", text_if_rejected)
    )
    return (
        staged.filter(is_accepted).select("file_name", "line_id", *layout.columns),
        staged.filter(~is_accepted).select(
            "file_name", "line_id", "line_text", "verdict"
        ),
    )


def load_export(
    lines: DataFrame,
    table: KeyedTable,
    layout: Layout,
    staging: StagingArea,
    quarantine: SnapshotTable,
) -> None:
    """Upsert the latest valid line per key, including its `line_id`, then validate the table.

    `quarantine` is overwritten with this export's rejected lines, so reloading is idempotent.
    """
    accepted, rejected = validate_export_lines(lines, layout, staging)
    quarantine.replace(rejected)
    latest = merge.get_latest_per_key(
        accepted.drop("file_name"), [layout.key], [layout.watermark, "line_id"]
    )
    table.create_if_absent(
        create_local_dataframe(lines.sparkSession, [], layout.schema)
    )
    table.upsert(latest)
    enforce_quality_gate(table.read(), layout)
