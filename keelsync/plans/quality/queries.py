"""Read-only plans that validate loads, destinations and raw JSON text."""

from pyspark.sql import DataFrame, SparkSession

from keelsync.layout import CLIENTS, EVENTS
from keelsync.operators import quality, schema_checks
from keelsync.operators.stacking import union_with_label
from keelsync.session import ensure_min_partitions
from keelsync.sources.dataset import read_table


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each destination for duplicate keys, then nulls, and report its first failure."""
    reports = {
        table_name: quality.build_quality_report(
            read_table(spark, data_dir, table_name), EVENTS
        )
        for table_name in ("dst_events", "replica_events")
    }
    return union_with_label(reports, "table_name")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all duplicate keys in the replica."""
    return quality.repeated_keys(
        read_table(spark, data_dir, "replica_events"), EVENTS.key
    )


def duplicate_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica's ten lowest duplicate keys, as listed in a quality check error."""
    return quality.find_lowest_duplicate_keys(
        read_table(spark, data_dir, "replica_events"), EVENTS.key
    )


def null_key_or_watermark_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replica rows with a null key or watermark."""
    return quality.count_null_rows(
        read_table(spark, data_dir, "replica_events"), EVENTS
    )


def duplicates_by_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replica's duplicate keys and nulls per 20-minute load window to find bad loads."""
    replica_df = read_table(spark, data_dir, "replica_events")
    return quality.check_by_load_window(replica_df, EVENTS, "loaded_ts")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the not-null and primary-key violations that incoming events and scores would cause."""
    reports = {
        table_name: quality.count_violations(
            read_table(spark, data_dir, table_name), layout
        )
        for table_name, layout in (("event_feed", EVENTS), ("client_rescores", CLIENTS))
    }
    return union_with_label(reports, "table_name")


def validate_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared schema in each export file."""
    lines_df = ensure_min_partitions(read_table(spark, data_dir, "export_lines"))
    return schema_checks.count_schema_violations_per_file(lines_df, EVENTS)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields, reporting their value types and when each was observed."""
    source_df = ensure_min_partitions(read_table(spark, data_dir, "src_events"))
    return schema_checks.profile_schema_drift(
        source_df, "payload", seen_at=EVENTS.watermark
    )
