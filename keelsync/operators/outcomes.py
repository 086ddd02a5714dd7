"""Outcome metrics for the groups of a split: events, orders, revenue and contact uplift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions import json_values as js
from keelsync.functions.arithmetic import floor_div
from keelsync.functions.predicates import is_true
from keelsync.operators.ordering import group_size
from keelsync.operators.split import SplitRule, rank_clients

ORDER_TYPE = "order"

# Amounts of this magnitude or greater are treated as errors and excluded from revenue.
_AMOUNT_LIMIT = 1e9
# Smaller amounts round to zero. Skip them, as casting an extreme exponent to decimal is expensive.
_NEGLIGIBLE_AMOUNT = 1e-3


def with_orders(events_df: DataFrame) -> DataFrame:
    """Add `is_order` and, where it is a JSON number, the order `amount` rounded to cents."""
    payload = F.col("payload")
    fields = F.col("_fields")
    # Skip parsing payloads with neither the type literal nor Unicode escapes; they can't be orders.
    candidate_payload = F.when(
        payload.contains(f'"{ORDER_TYPE}"') | payload.contains("\\u"), payload
    )
    is_order = is_true(js.string_value(fields["type"]) == ORDER_TYPE)
    amount = F.when(is_order, parse_amount(fields["amount"]))
    return (
        js.with_json_fields(events_df, candidate_payload, ["type", "amount"], "_fields")
        .withColumns({"is_order": is_order, "amount": amount})
        .drop("_fields")
    )


def parse_amount(token: Column) -> Column:
    """Parse a JSON number and round it to cents. Return null if non-numeric or out of range."""
    number_text = js.number_text(token)
    magnitude = F.abs(number_text.try_cast("double"))
    # A value just below the limit rounds up to it as a double, but its digits still start with 9.
    is_just_below_limit = (magnitude == _AMOUNT_LIMIT) & number_text.rlike(
        r"\A-?[0.]*9"
    )
    is_in_range = (magnitude > _NEGLIGIBLE_AMOUNT) & (
        (magnitude < _AMOUNT_LIMIT) | is_just_below_limit
    )
    return F.when(is_in_range, number_text).cast("decimal(12,2)")


def aggregate_client_activity(events_df: DataFrame) -> DataFrame:
    """Pre-aggregate events, orders and revenue to one row per client to avoid join skew."""
    return (
        with_orders(events_df.filter(F.isnotnull("client_id")))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_order").alias("orders"),
            F.sum("amount").alias("revenue"),
        )
    )


def aggregate_group_outcomes(
    clients_df: DataFrame, events_df: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Aggregate activity per split group.

    Clients without events are included; events from unknown clients are excluded.
    """
    return (
        rule.deal(rank_clients(clients_df))
        .join(aggregate_client_activity(events_df), "client_id", "left")
        .groupBy("split_id", "is_contact")
        .agg(
            F.count("*").alias("client_count"),
            F.zeroifnull(F.sum("events")).alias("event_count"),
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            F.count_if(F.col("orders") > 0).alias("buyer_count"),
            F.zeroifnull(F.sum("revenue")).cast("decimal(20,2)").alias("revenue"),
        )
    )


def compute_uplift_by_decile(
    clients_df: DataFrame, events_df: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Compute contact and holdout conversion rates, and their difference, per score decile."""
    ranked_df = rule.deal(rank_clients(clients_df, clients_in_all=group_size()))
    decile = (floor_div(10 * (F.col("rn") - 1), "clients_in_all") + 1).cast("int")
    converted = is_true(F.col("orders") > 0).cast("int")
    arms = {"contact": F.col("is_contact"), "holdout": ~F.col("is_contact")}

    def compute_rate_variance(arm: str) -> Column:
        rate = F.col(f"{arm}_rate")
        return F.try_divide(rate * (1 - rate), F.col(f"{arm}_count"))

    return (
        ranked_df.join(aggregate_client_activity(events_df), "client_id", "left")
        .groupBy(decile.alias("decile"))
        .agg(
            *(F.count_if(in_arm).alias(f"{arm}_count") for arm, in_arm in arms.items()),
            *(
                F.avg(F.when(in_arm, converted)).alias(f"{arm}_rate")
                for arm, in_arm in arms.items()
            ),
        )
        .withColumns(
            {
                "effect": F.col("contact_rate") - F.col("holdout_rate"),
                "std_error": F.sqrt(
                    compute_rate_variance("contact") + compute_rate_variance("holdout")
                ),
            }
        )
    )
