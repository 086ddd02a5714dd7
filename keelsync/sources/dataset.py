"""The standard input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.cursor import Cursor

MAIN_JOB = "main"

_EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, payload string, updated_ts timestamp_ntz"
)
_CLIENT_SCHEMA = "client_id bigint, client_score decimal(10,2), time_zone string"

SCHEMAS = {
    # Source table, with one current row per event.
    "src_events": f"{_EVENT_SCHEMA}, client_id bigint",
    # Destination table as last written by the main job, with one destination-only column.
    "dst_events": f"{_EVENT_SCHEMA}, review_note string",
    # Append-only second destination, without constraints.
    "replica_events": f"{_EVENT_SCHEMA}, loaded_ts timestamp_ntz",
    # Raw change feed. Records may be out of order, duplicated or incomplete.
    "event_feed": f"delivery_id bigint, batch_id bigint, landed_ts timestamp_ntz, {_EVENT_SCHEMA}",
    # Raw lines from JSON Lines export files.
    "export_lines": "line_id bigint, file_name string, line_text string",
    # Clients to split, and their pending score updates.
    "scored_clients": _CLIENT_SCHEMA,
    "client_rescores": f"rescore_id bigint, {_CLIENT_SCHEMA}, scored_ts timestamp_ntz",
    # Current cursor of each job that reads the source.
    "sync_cursors": "job_name string, last_watermark timestamp_ntz, last_key bigint",
    # Run log and cursor commit history.
    "task_attempts": (
        "attempt_id bigint, job_name string, run_ts timestamp_ntz, task_name string, "
        "try_number int, started_ts timestamp_ntz, ended_ts timestamp_ntz, outcome string, "
        "loaded_rows bigint, error_text string"
    ),
    "cursor_commits": (
        "commit_id bigint, job_name string, run_ts timestamp_ntz, saved_ts timestamp_ntz, "
        "cursor_json string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def saved_cursor(
    spark: SparkSession, data_dir: str, job_name: str = MAIN_JOB
) -> Cursor:
    """Return the job's cursor from `sync_cursors`, or the initial cursor if it has none."""
    cursors = read_table(spark, data_dir, "sync_cursors")
    row = cursors.filter(F.col("job_name") == job_name).first()
    return Cursor(row.last_watermark, row.last_key) if row else Cursor()
