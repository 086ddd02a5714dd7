"""Persist campaign group assignments and export the resulting call lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.layout import CLIENTS
from keelsync.operators.split import SplitRule, count_group_transitions, rank_clients
from keelsync.session import materialize
from keelsync.sources.folders import Folder
from keelsync.sources.tables import AppendTable, CsvTable, KeyedTable, SnapshotTable


def assign_new_clients(
    assignment_table: AppendTable, clients: DataFrame, rule: SplitRule = SplitRule()
) -> int:
    """Assign groups to unassigned clients, continuing from the last assigned rank.

    Existing assignments are unchanged, and group sizes differ by at most one. Returns the number
    of clients added.
    """
    assigned_count = 0
    if assignment_table.exists():
        assigned = assignment_table.read()
        assigned_count = assigned.count()
        clients = materialize(clients.join(assigned, CLIENTS.key, "left_anti"))
    added_count = clients.count()
    if added_count or not assignment_table.exists():
        ranked = rank_clients(clients).withColumn("rn", F.col("rn") + assigned_count)
        assignment_table.append(rule.deal(ranked))
    return added_count


def reassign_groups(
    clients: KeyedTable,
    scores: DataFrame,
    folder: Folder,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Upsert new scores (one row per client) and recompute all group assignments.

    The previous and new assignments are both stored under `folder`. Returns the group transition
    counts.
    """
    before = SnapshotTable(folder / "before").replace(
        rule.deal(rank_clients(clients.read()))
    )
    rescored = clients.upsert(scores, update=["client_score"])
    after = SnapshotTable(folder / "after").replace(
        rule.deal(rank_clients(clients.read()))
    )
    return count_group_transitions(before, after, rescored, rule)


class CallLists:
    """Stores contacts as CSV files partitioned by time zone, and holdouts as a snapshot table."""

    def __init__(self, folder: Folder):
        self.contacts = CsvTable(folder / "contacts")
        self.holdouts = SnapshotTable(folder / "holdouts")

    def export(self, clients: DataFrame, rule: SplitRule = SplitRule()) -> None:
        """Overwrite the call lists. A large time zone spans several files, named in call order."""
        assigned = materialize(rule.deal(rank_clients(clients)))
        contacts, holdouts = (
            assigned.filter(F.col("is_contact") == flag).select(
                *CLIENTS.columns, "split_id"
            )
            for flag in (True, False)
        )
        call_lists = (
            rank_clients(contacts, within=["time_zone"])
            .withColumnRenamed("rn", "call_order")
            .withColumn("zone", _folder_name("time_zone"))
        )
        self.holdouts.replace(holdouts)
        self.contacts.replace(
            call_lists.sortWithinPartitions("zone", "call_order"), ["zone"]
        )

    def read(self) -> DataFrame:
        """Read the exported contact lists."""
        # CSV cannot distinguish an empty string from null, and a client's time zone is never null.
        return self.contacts.read().drop("zone").fillna({"time_zone": ""})


def _folder_name(zone_column: str) -> Column:
    """Build a filesystem-safe name. The hash suffix prevents collisions between sanitized zones."""
    sanitized = F.substring(F.regexp_replace(zone_column, "[^A-Za-z0-9]+", "_"), 1, 64)
    return F.concat_ws("-", sanitized, F.lower(F.hex(F.xxhash64(zone_column))))
