"""Plans that split `scored_clients` into groups and measure campaign outcomes.

Plans that assign groups take an optional `SplitRule`; the default is six groups, with 1, 4 and 6
contacted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.jobs import campaign
from keelsync.layout import CLIENTS
from keelsync.models.clients import train_propensity_model, train_uplift_model
from keelsync.models.store import ModelStore
from keelsync.operators import outcomes, split
from keelsync.operators.split import SplitRule
from keelsync.plans.workspace import Workspace
from keelsync.session import scratch_folder
from keelsync.sources.dataset import read_table
from keelsync.sources.tables import AppendTable

_RULE = SplitRule()
_CAMPAIGN_WEEK = datetime(2026, 3, 23)


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients from 1 by descending score, breaking ties by ID."""
    return split.rank_clients(_read_clients(spark, data_dir))


def round_robin_split(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Assign ranked clients to groups round-robin, so group sizes differ by at most one."""
    return rule.deal(global_rank(spark, data_dir)).drop("is_contact")


def flag_contact_groups(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Return each client's group and whether that group is contacted."""
    return rule.deal(global_rank(spark, data_dir)).select(
        CLIENTS.key, "split_id", "is_contact"
    )


def client_split(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Return every client with group and contact flag, contacts first, then by descending score."""
    return split.build_split_report(_read_clients(spark, data_dir), rule)


def split_by_time_zone(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Stratify the split by time zone so that every zone has balanced groups."""
    ranked = split.rank_clients(_read_clients(spark, data_dir), within=["time_zone"])
    return rule.deal(ranked).withColumnRenamed("rn", "zone_rank")


def split_balance(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Report each group's size and score statistics to check balance before a campaign."""
    return split.compute_score_balance(_read_clients(spark, data_dir), rule)


def split_zone_balance(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Report time zone balance across groups, which the split does not guarantee."""
    return split.compute_time_zone_balance(_read_clients(spark, data_dir), rule)


def split_after_rescore(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Count client transitions between groups after applying the new scores."""
    workspace = Workspace(spark, data_dir)
    clients = workspace.stored_copy("scored_clients", CLIENTS.key)
    scores = split.get_latest_scores(workspace.table("client_rescores"))
    return campaign.reassign_groups(
        clients, scores, workspace.folder / "assignments", rule
    )


def split_new_clients(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Return assignments after adding new clients mid-campaign. Existing ones are unchanged."""
    assignment_table = AppendTable(scratch_folder(spark, "assignment"))
    initial_client_count = campaign.assign_new_clients(
        assignment_table, _read_clients(spark, data_dir), rule
    )
    scores = split.get_latest_scores(read_table(spark, data_dir, "client_rescores"))
    campaign.assign_new_clients(assignment_table, scores, rule)
    return (
        assignment_table.read()
        .withColumn("is_new", F.col("rn") > initial_client_count)
        .drop("rn")
    )


def contact_list_export(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Export contacts to one CSV call list per time zone and read the lists back."""
    call_lists = campaign.CallLists(scratch_folder(spark, "lists"))
    call_lists.export(_read_clients(spark, data_dir), rule)
    return call_lists.read()


def split_outcomes(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Aggregate events, orders, buyers and revenue per group."""
    return outcomes.aggregate_group_outcomes(
        _read_clients(spark, data_dir), _read_events(spark, data_dir), rule
    )


def contact_effect(
    spark: SparkSession, data_dir: str, rule: SplitRule = _RULE
) -> DataFrame:
    """Compare contact and holdout order rates per score decile, with the standard error."""
    return outcomes.compute_uplift_by_decile(
        _read_clients(spark, data_dir), _read_events(spark, data_dir), rule
    )


def learn_client_score(
    spark: SparkSession,
    data_dir: str,
    rule: SplitRule = _RULE,
    cutoff: datetime = _CAMPAIGN_WEEK,
) -> DataFrame:
    """Split clients by their predicted propensity to order in the week starting at `cutoff`."""
    store = ModelStore(scratch_folder(spark, "propensity"))
    scores = train_propensity_model(
        _read_clients(spark, data_dir), _read_events(spark, data_dir), cutoff, store
    )
    return rule.deal(split.rank_clients(scores, "propensity")).drop("rn")


def learn_contact_uplift(
    spark: SparkSession,
    data_dir: str,
    rule: SplitRule = _RULE,
    start: datetime = _CAMPAIGN_WEEK,
) -> DataFrame:
    """Estimate each client's uplift in order probability if contacted, and select next contacts."""
    store = ModelStore(scratch_folder(spark, "uplift"))
    return train_uplift_model(
        _read_clients(spark, data_dir),
        _read_events(spark, data_dir),
        start,
        store,
        rule,
    )


def _read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_clients")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "src_events")
