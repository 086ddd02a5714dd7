"""Plans that upsert rows by key, and that initialize, repair and migrate the target tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.functions import json_values as js
from keelsync.functions.predicates import is_complete
from keelsync.jobs import loads, maintenance
from keelsync.layout import CLIENTS, EVENTS
from keelsync.operators import history, merge
from keelsync.operators.extract import backlog
from keelsync.operators.split import get_latest_scores
from keelsync.operators.stacking import union_with_label
from keelsync.plans.workspace import Workspace, with_cursor, with_label
from keelsync.session import (
    create_local_dataframe,
    materialize,
    run_concurrently,
    ensure_min_partitions,
)
from keelsync.sources.dataset import read_table, saved_cursor
from keelsync.sources.landing import ExportLandingZone
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable

# Maps each source table to its layout, seed data table and deduplication ordering column.
_SEEDS = {
    "src_events": (EVENTS, "event_feed", "delivery_id"),
    "scored_clients": (CLIENTS, "client_rescores", "rescore_id"),
}


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table creation against an existing destination, leaving its rows unchanged."""
    table = Workspace(spark, data_dir).stored_copy()
    table.create_if_absent(create_local_dataframe(spark, [], EVENTS.schema))
    return table.read()


def init_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables and seed both sources twice; the second run is a no-op."""
    workspace = Workspace(spark, data_dir)
    destination = KeyedTable(workspace.folder / "destination", EVENTS.key)
    destination.create_if_absent(create_local_dataframe(spark, [], EVENTS.schema))

    def seed_twice(table_name: str) -> DataFrame:
        layout, seed_source, order_column = _SEEDS[table_name]
        table = workspace.stored_copy(table_name, layout.key)
        valid_df = workspace.table(seed_source).filter(is_complete(layout))
        seed_df = materialize(
            merge.get_latest_per_key(valid_df, [layout.key], [order_column])
        )
        runs = {run_no: loads.seed_table(table, layout, seed_df) for run_no in (1, 2)}
        return union_with_label(runs, "run_no")

    reports = run_concurrently(spark, seed_twice, _SEEDS)
    return union_with_label(dict(zip(_SEEDS, reports, strict=True)), "table_name")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each event's last delivery into the destination, even if it is older or has nulls."""
    feed_df = read_table(spark, data_dir, "event_feed").filter(F.isnotnull(EVENTS.key))
    batch_df = merge.get_latest_per_key(feed_df, [EVENTS.key], ["delivery_id"]).select(
        *EVENTS.columns
    )
    merged_df = merge.upsert(
        read_table(spark, data_dir, "dst_events"), batch_df, EVENTS.key
    )
    return merged_df.withColumnRenamed(merge.ACTION, "action")


def insert_on_conflict_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest scores, inserting new clients and preserving existing clients' zones."""
    clients_df = read_table(spark, data_dir, "scored_clients")
    scores_df = get_latest_scores(read_table(spark, data_dir, "client_rescores"))
    merged_df = merge.upsert(
        clients_df, scores_df, CLIENTS.key, update=["client_score"]
    )
    return merged_df.withColumnRenamed(merge.ACTION, "action")


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the destination, applying or rejecting each batch as a whole."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_copy()
    batch_log = AppendTable(workspace.folder / "batch_log")
    loads.load_batches(
        workspace.table("event_feed"), table, EVENTS, workspace.staging, batch_log
    )
    return table.read()


def merge_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the destination, updating existing rows only with newer versions."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_copy()
    feed_df = workspace.table("event_feed")
    quarantine = AppendTable(workspace.folder / "quarantine")
    written_df = loads.upsert_if_newer(
        feed_df, table, EVENTS, ["updated_ts", "delivery_id"], quarantine
    )

    incoming_keys_df = feed_df.filter(is_complete(EVENTS)).select(EVENTS.key).distinct()
    actions_df = written_df.select(EVENTS.key, F.col(merge.ACTION).alias("action"))
    return with_label(
        table.read(),
        with_label(incoming_keys_df, actions_df, merge.IGNORED),
        merge.KEPT,
    )


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into the destination and quarantine invalid lines."""
    workspace = Workspace(spark, data_dir)
    landing = ExportLandingZone(workspace.folder / "exports")
    landing.land(workspace.table("export_lines"))
    table = workspace.stored_copy()
    quarantine = SnapshotTable(workspace.folder / "quarantine")
    loads.load_export(
        ensure_min_partitions(landing.read()),
        table,
        EVENTS,
        workspace.staging,
        quarantine,
    )
    return table.read()


def sync_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source to the destination, soft-deleting rows no longer in the source."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_copy()
    maintenance.mirror_table(table, workspace.table("src_events"), EVENTS)
    return table.read()


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replica to each event's latest complete row so it passes quality checks."""
    workspace = Workspace(spark, data_dir)
    repaired_table = KeyedTable(workspace.folder / "repaired", EVENTS.key)
    quarantine = AppendTable(workspace.folder / "quarantine")
    replica_df = workspace.table("replica_events")
    maintenance.repair_table(
        replica_df, repaired_table, EVENTS, quarantine, tie_break=["loaded_ts"]
    )
    return repaired_table.read()


def migrate_destination_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `client_id` from the source and `event_type` from the payload to the destination."""
    workspace = Workspace(spark, data_dir)
    client_ids_df = workspace.table("src_events").select(EVENTS.key, "client_id")

    def add_client_and_type(df: DataFrame) -> DataFrame:
        joined_df = ensure_min_partitions(df).join(client_ids_df, EVENTS.key, "left")
        parsed_df = js.with_json_fields(joined_df, "payload", ["type"], "event_type")
        return parsed_df.withColumn(
            "event_type", js.string_value(F.col("event_type.type"))
        )

    table = workspace.stored_copy()
    maintenance.migrate_table(table, [maintenance.Migration(2, add_client_and_type)])
    return table.read()


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log of the changes that merging the backlog would make, with old and new values."""
    workspace = Workspace(spark, data_dir)
    backlog_df = backlog(
        workspace.table("src_events"), EVENTS, saved_cursor(spark, data_dir)
    )
    changes_df = history.change_log(workspace.table("dst_events"), backlog_df, EVENTS)
    return SnapshotTable(workspace.folder / "change_log").replace(changes_df)


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one run using its change log and return the restored destination and cursor."""
    workspace = Workspace(spark, data_dir)
    job = workspace.main_job(workspace.stored_copy())
    before_df = job.destination.read()
    cursor = job.saved_cursor()
    changes_df = history.change_log(before_df, job.run().batch, EVENTS)
    change_log_df = SnapshotTable(workspace.folder / "change_log").replace(changes_df)
    maintenance.roll_back(job, change_log_df, cursor)
    return with_cursor(job.destination.read(), job.saved_cursor())


def recopy_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync key ranges with mismatched checksums and return the rows written."""
    workspace = Workspace(spark, data_dir)
    table = workspace.stored_copy()
    source_df = workspace.table("src_events")
    written_df = maintenance.resync_mismatched_ranges(table, source_df, EVENTS)
    return written_df.withColumnRenamed(merge.ACTION, "action")


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each event with its validity interval (SCD Type 2)."""
    workspace = Workspace(spark, data_dir)
    versions_df = history.build_version_history(
        workspace.table("event_feed"), EVENTS, ["delivery_id"]
    )
    return SnapshotTable(workspace.folder / "history").replace(versions_df)


def events_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 3, 16)
) -> DataFrame:
    """Return the version of each event that was valid at `as_of`, from the history table."""
    return history.get_snapshot_as_of(event_version_history(spark, data_dir), as_of)
