"""Audience splitting: rank clients by score, assign groups round-robin and flag contacts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.defaults import CONTACT_GROUPS, GROUP_COUNT
from keelsync.functions.arithmetic import floor_div
from keelsync.functions.predicates import is_complete, is_true
from keelsync.layout import CLIENTS
from keelsync.operators.merge import get_latest_per_key
from keelsync.operators.ordering import (
    WindowMeasure,
    group_size,
    with_window_measures,
    row_number,
)

RESCORE_ORDER = ("scored_ts", "rescore_id")


@dataclass(frozen=True)
class SplitRule:
    """Split configuration: the number of groups (numbered from 1) and which ones to contact."""

    groups: int = GROUP_COUNT
    contact_groups: Sequence[int] = CONTACT_GROUPS

    def __post_init__(self) -> None:
        if self.groups < 1 or not set(self.contact_groups) <= set(self.numbers):
            raise ValueError(
                f"{self.contact_groups} are not among {self.groups} groups"
            )

    @property
    def numbers(self) -> range:
        return range(1, self.groups + 1)

    def split_id(self, rank: Column) -> Column:
        return ((rank - 1) % self.groups + 1).cast("int")

    def is_contact(self, split_id: Column) -> Column:
        return is_true(split_id.isin(list(self.contact_groups)))

    def size(self, split_id: Column, client_count: Column) -> Column:
        """Return how many of the top `client_count` clients are assigned to group `split_id`."""
        return floor_div(client_count - split_id + self.groups, self.groups)

    def deal(self, ranked: DataFrame, rank_col: str = "rn") -> DataFrame:
        """Assign ranked rows to groups round-robin, adding `split_id` and `is_contact`."""
        split_id = self.split_id(F.col(rank_col))
        return ranked.withColumns(
            {"split_id": split_id, "is_contact": self.is_contact(split_id)}
        )


def rank_clients(
    clients: DataFrame,
    score_col: str = "client_score",
    within: Sequence[str] = (),
    row_count: int | None = None,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Add `rn`, the 1-based rank by descending score and then ID, partitioned by `within` if set.

    `extra_measures` use the same ordering. Passing a known `row_count` saves a pass over the data.
    """
    order_by = [-F.col(score_col), CLIENTS.key]
    return with_window_measures(
        clients, order_by, within, row_count, rn=row_number(), **extra_measures
    )


def build_split_report(
    clients: DataFrame, rule: SplitRule = SplitRule(), row_count: int | None = None
) -> DataFrame:
    """Return every client with its group, sorted with contacts first, then by descending score."""
    assignments = rule.deal(rank_clients(clients, row_count=row_count))
    return assignments.orderBy(F.desc("is_contact"), "rn").drop("rn")


def get_latest_scores(rescores: DataFrame) -> DataFrame:
    """Return the latest complete score record for each client."""
    complete_scores = rescores.filter(is_complete(CLIENTS))
    return get_latest_per_key(complete_scores, [CLIENTS.key], RESCORE_ORDER).select(
        *CLIENTS.columns
    )


def compute_score_balance(
    clients: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compute the size and score statistics of each group.

    A client's rank within its group is derived from its global rank, so the exact median is
    found without sorting each group again.
    """
    assignments = rule.deal(rank_clients(clients, clients_in_all=group_size()))
    score = F.col("client_score")
    split_id = F.col("split_id")
    rank_in_split, split_size = (
        rule.size(split_id, F.col(name)) for name in ("rn", "clients_in_all")
    )
    is_lower_median = rank_in_split == floor_div(split_size, 2) + 1
    return assignments.groupBy("split_id", "is_contact").agg(
        F.count("*").alias("client_count"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        (F.sum(score).cast("double") / F.count("*")).alias("mean_score"),
        F.max(F.when(is_lower_median, score)).alias("median_score"),
        F.stddev_samp(score).alias("stddev_score"),
    )


def compute_time_zone_balance(
    clients: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compare client counts per time zone and group, including zeros, with a proportional split."""
    assignments = rule.deal(rank_clients(clients, clients_in_all=group_size()))
    zone_counts = assignments.groupBy("time_zone", "clients_in_all").agg(
        F.count("*").cast("double").alias("zone_clients"),
        F.array(
            *(
                F.struct(
                    F.lit(split_id).alias("split_id"),
                    F.count_if(F.col("split_id") == split_id).alias("client_count"),
                )
                for split_id in rule.numbers
            )
        ).alias("splits"),
    )
    split_size = rule.size(F.col("split_id"), F.col("clients_in_all"))
    expected_count = F.col("zone_clients") * split_size / F.col("clients_in_all")
    return (
        zone_counts.select("*", F.inline("splits"))
        .filter(split_size > 0)
        .select(
            "time_zone",
            "split_id",
            "client_count",
            expected_count.alias("expected_count"),
            (F.col("client_count") / expected_count).alias("count_ratio"),
        )
    )


def count_group_transitions(
    old_assignments: DataFrame,
    new_assignments: DataFrame,
    rescored: DataFrame,
    rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Count clients by old and new group. Previously unassigned clients have old group 0."""
    key = CLIENTS.key
    old_split = F.col("old_split_id")
    new_split = F.col("new_split_id")
    return (
        new_assignments.select(key, F.col("split_id").alias("new_split_id"))
        .join(old_assignments.select(key, "split_id"), key, "left")
        .join(rescored.select(key, F.lit(True).alias("is_rescored")), key, "left")
        .groupBy(F.zeroifnull("split_id").alias("old_split_id"), "new_split_id")
        .agg(
            F.count("*").alias("client_count"),
            F.count("is_rescored").alias("rescored_count"),
        )
        .withColumn(
            "contact_changed", rule.is_contact(old_split) != rule.is_contact(new_split)
        )
    )
