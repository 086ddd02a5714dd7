"""Helpers for building test rows and DataFrames."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS

EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, payload string, updated_ts timestamp_ntz"
)


def at(time_str: str | None, day: int = 1) -> datetime | None:
    """Return a timestamp for the given time and day in January 2026."""
    return (
        None
        if time_str is None
        else datetime.fromisoformat(f"2026-01-{day:02d} {time_str}")
    )


def event(
    key: int | None, time_str: str | None, payload: str | None = "first", day: int = 1
) -> tuple:
    """Build an event row last updated at `time_str`."""
    return key, at("08:00"), payload, at(time_str, day)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, EVENT_SCHEMA)


def clients(
    spark: SparkSession, scores: dict[int, str], zone: str = "UTC"
) -> DataFrame:
    rows = [(key, Decimal(score), zone) for key, score in scores.items()]
    return create_local_dataframe(spark, rows, SCHEMAS["scored_clients"])


def feed(
    spark: SparkSession, deliveries: dict[int, tuple], landed: str = "12:00"
) -> DataFrame:
    """Build a feed from events keyed by delivery ID, all with the same batch and arrival time."""
    rows = [
        (delivery_id, 1, at(landed), *values)
        for delivery_id, values in deliveries.items()
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["event_feed"])


# The five demo events, in cursor order. Events 3 and 4 tie on the watermark.
FIVE_EVENTS = [
    (1, at("09:00"), '{"type":"signup"}', at("09:05")),
    (2, at("09:10"), '{"type":"purchase"}', at("09:15")),
    (3, at("09:20"), '{"type":"refund"}', at("09:20")),
    (4, at("09:25"), '{"type":"purchase"}', at("09:20")),
    (5, at("09:30"), '{"type":"support"}', at("09:40")),
]
