"""Incrementally maintain daily event counts and amounts alongside a sync job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.functions import json_values as js
from keelsync.functions.clock import date_of
from keelsync.jobs.sync import SyncJob
from keelsync.operators.outcomes import parse_amount
from keelsync.operators.stacking import union_with_label
from keelsync.session import ensure_min_partitions
from keelsync.sources.tables import SnapshotTable

GROUP = ("event_date", "event_type")


@dataclass(frozen=True)
class DailyTotals:
    """Maintains `event_count` and `amount_total` per `GROUP` for a job's Parquet destination.

    The totals are published together with the destination version they reflect, so each load is
    counted exactly once, regardless of where a run fails or what its retry loads.
    """

    job: SyncJob
    table: SnapshotTable

    def run(self) -> None:
        """Run the job once, saving its cursor only after the totals have been written."""
        self.job.run_log.begin()
        batch = self.job.load()
        self.refresh()
        self.job.commit(batch.cursor)

    def refresh(self) -> DataFrame:
        """Update the stored totals: add new destination rows and subtract those they replaced."""
        last_version = self.table.notes().get("destination_version", 0)
        removed, added, version = self.job.destination.changes_since(last_version)
        if last_version:
            grouped = union_with_label({-1: removed, 1: added}, "copies").groupBy(
                "event_ts", "payload"
            )
            net_changes = grouped.agg(F.sum("copies").alias("copies")).filter(
                F.col("copies") != 0
            )
            contributions = _contributions(net_changes).unionByName(self.table.read())
        else:
            contributions = _contributions(
                ensure_min_partitions(added).withColumn("copies", F.lit(1))
            )
        totals = contributions.groupBy(*GROUP).agg(
            F.sum("event_count").alias("event_count"),
            F.sum("amount_total").cast("decimal(20,2)").alias("amount_total"),
        )
        return self.table.replace(
            totals.filter("event_count > 0"), destination_version=version
        )


def _contributions(events: DataFrame) -> DataFrame:
    """Return each event's contribution to its group's totals, weighted by `copies`."""
    fields, weight = F.col("_fields"), F.col("copies")
    return js.with_json_fields(events, "payload", ["type", "amount"], "_fields").select(
        date_of("event_ts").alias("event_date"),
        js.string_value(fields["type"]).alias("event_type"),
        weight.alias("event_count"),
        (weight * F.zeroifnull(parse_amount(fields["amount"]))).alias("amount_total"),
    )
