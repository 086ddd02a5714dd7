"""Streaming job that applies score updates to the client table and recomputes its split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.jobs.loads import upsert_if_newer
from keelsync.layout import CLIENTS
from keelsync.operators.split import RESCORE_ORDER, SplitRule, rank_clients
from keelsync.sources.folders import Folder
from keelsync.sources.staging import StagingArea
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from keelsync.streaming.runner import StreamJob


class LiveSplit:
    """Maintains a client table and its published split from score updates arriving in any order.

    A single score update can change the group of every lower-ranked client, so the split is always
    rewritten in full.
    """

    def __init__(self, folder: Folder, rule: SplitRule = SplitRule()):
        self.folder = folder
        self.rule = rule
        self.clients = KeyedTable(folder / "clients", CLIENTS.key)
        self.split = SnapshotTable(folder / "split")
        self.quarantine = AppendTable(folder / "quarantine")
        self._staging = StagingArea(folder)

    def follow(self, initial_clients: DataFrame, rescores: DataFrame) -> StreamJob:
        """Build the job, seeding a new table with `initial_clients`, which any rescore overrides."""
        null_columns = {
            name: F.lit(None).cast(rescores.schema[name].dataType)
            for name in RESCORE_ORDER
        }
        self.clients.create_if_absent(initial_clients.withColumns(null_columns))
        return StreamJob(rescores, self._apply, self.folder / "checkpoint")

    def publish(self) -> None:
        """Recompute the split from the current client table. Runs after every micro-batch."""
        ranked_df = rank_clients(
            self._staging.replace(self.clients.read().select(*CLIENTS.columns))
        )
        self.split.replace(self.rule.deal(ranked_df).drop("rn"))

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        upsert_if_newer(
            batch_df, self.clients, CLIENTS, RESCORE_ORDER, self.quarantine, batch_id
        )
        self.publish()
