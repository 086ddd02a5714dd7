import csv
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from keelsync.jobs.campaign import CallLists, assign_new_clients, reassign_groups
from keelsync.operators.outcomes import with_orders
from keelsync.operators.split import (
    SplitRule,
    compute_score_balance,
    build_split_report,
)
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import read_table
from keelsync.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tests.building import clients
from tests.comparing import collect_sorted_rows, collect_sorted_values

# The scores of the eight demo clients, in rank order. Clients 102 and 103 tie.
SCORES = {
    101: "99.50",
    102: "95.00",
    103: "95.00",
    104: "90.25",
    105: "88.00",
    106: "81.30",
    107: "75.00",
    108: "72.10",
}


def test_split_report_lists_contacts_first_then_by_descending_score(spark):
    report_df = build_split_report(
        clients(spark, dict(reversed(SCORES.items()))).repartition(3)
    )
    assert [
        (row.client_id, row.split_id, row.is_contact) for row in report_df.collect()
    ] == [
        (101, 1, True),
        (104, 4, True),
        (106, 6, True),
        (107, 1, True),
        (102, 2, False),
        (103, 3, False),
        (105, 5, False),
        (108, 2, False),
    ]


@pytest.mark.parametrize("count", [1, 5, 13])
def test_tied_scores_are_assigned_round_robin_by_client_id(spark, count):
    report_df = build_split_report(clients(spark, dict.fromkeys(range(count), "50")))
    assert collect_sorted_rows(report_df, "client_id", "split_id") == [
        (n, n % 6 + 1) for n in range(count)
    ]


def test_group_count_and_contact_groups_are_configurable(spark):
    balance_df = compute_score_balance(
        clients(spark, SCORES), SplitRule(groups=3, contact_groups=[2])
    )
    assert collect_sorted_rows(
        balance_df, "split_id", "is_contact", "client_count", "median_score"
    ) == [
        (1, False, 3, Decimal("90.25")),
        (2, True, 3, Decimal("88.00")),
        (3, False, 2, Decimal("81.30")),
    ]


def test_contact_flag_is_never_null(spark):
    assert (
        spark.range(1).select(SplitRule().is_contact(F.lit(None))).first()[0] is False
    )


@pytest.mark.parametrize(("groups", "contact_groups"), [(0, []), (3, [4]), (3, [0])])
def test_invalid_split_rule_is_rejected(groups, contact_groups):
    with pytest.raises(ValueError):
        SplitRule(groups, contact_groups)


def test_assign_new_clients_is_idempotent_and_preserves_existing_assignments(
    spark, folder
):
    assignment_table = AppendTable(folder)
    assert assign_new_clients(assignment_table, clients(spark, SCORES)) == 8
    initial_rows = collect_sorted_rows(assignment_table.read())
    incoming_df = clients(spark, {101: "1", 200: "1", 201: "100"})
    assert [assign_new_clients(assignment_table, incoming_df) for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_sorted_rows(assignment_table.read())[:8] == initial_rows
    assert collect_sorted_rows(assignment_table.read(), "client_id", "split_id")[
        8:
    ] == [(200, 4), (201, 3)]


def test_reassign_groups_stores_before_and_after_snapshots(spark, folder):
    table = KeyedTable(folder / "clients", "client_id")
    table.replace(clients(spark, {1: "9", 2: "8"}))
    transitions_df = reassign_groups(
        table, clients(spark, {2: "10"}, zone="elsewhere"), folder
    )
    assert collect_sorted_rows(transitions_df) == [
        (1, 2, 1, 0, True),
        (2, 1, 1, 1, True),
    ]
    for name, expected in (("before", [(1, 1), (2, 2)]), ("after", [(1, 2), (2, 1)])):
        assert (
            collect_sorted_rows(
                SnapshotTable(folder / name).read(), "client_id", "split_id"
            )
            == expected
        )
    assert collect_sorted_rows(table.read()) == [(1, 9, "UTC"), (2, 10, "UTC")]


def test_call_lists_are_plain_csv_partitioned_by_time_zone(spark, folder, awkward_dir):
    clients_df = read_table(spark, awkward_dir, "scored_clients")
    call_lists = CallLists(folder)
    call_lists.export(clients_df)
    rows_by_partition = {}
    for uri in sorted(call_lists.read().inputFiles()):
        path = Path(unquote(urlparse(uri).path))
        with path.open(newline="", encoding="utf-8") as file:
            rows_by_partition.setdefault(path.parent.name, []).extend(
                csv.DictReader(file)
            )
    partition_zones = [
        {row["time_zone"] for row in rows} for rows in rows_by_partition.values()
    ]
    assert sorted(zone for (zone,) in partition_zones) == sorted(
        set(collect_sorted_values(call_lists.read(), "time_zone"))
    )
    for rows in rows_by_partition.values():
        assert [int(row["call_order"]) for row in rows] == list(range(1, len(rows) + 1))
    exported_df = call_lists.read().drop("call_order").union(call_lists.holdouts.read())
    assert collect_sorted_rows(exported_df, *clients_df.columns) == collect_sorted_rows(
        clients_df
    )


def test_export_overwrites_previous_export(spark, folder):
    call_lists = CallLists(folder)
    call_lists.export(clients(spark, SCORES, zone="Asia/Tokyo"))
    call_lists.export(clients(spark, {1: "2", 2: "1"}))
    assert collect_sorted_rows(call_lists.read()) == [(1, 2, "UTC", 1, 1)]
    assert collect_sorted_values(call_lists.holdouts.read(), "client_id") == [2]


def test_one_billion_amount_limit_is_checked_before_rounding(spark):
    just_below_limit = "999999999." + "9" * 40
    expected = {
        just_below_limit: 10**9,
        "-0.99999999999999999e9": -(10**9),
        "1e9": None,
        "1000000000.1": None,
    }
    payloads = [(text, f'{{"type": "order", "amount": {text}}}') for text in expected]
    orders_df = with_orders(
        create_local_dataframe(spark, payloads, "written string, payload string")
    )
    assert dict(collect_sorted_rows(orders_df, "written", "amount")) == expected
