"""Tests that models beat their baselines on held-out data and do not leak future data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelsync.functions.clock import timestamp_literal
from keelsync.models import runs
from keelsync.models.classifier import compute_roc_auc
from keelsync.models.clients import train_propensity_model, train_uplift_model
from keelsync.models.store import ModelStore
from keelsync.models.volume import forecast_week
from keelsync.plans.campaign.queries import learn_client_score, learn_contact_uplift
from keelsync.plans.capacity.queries import forecast_change_volume
from keelsync.plans.monitoring.queries import learn_run_failure
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS, read_table
from tests.comparing import query, collect_sorted_rows, collect_sorted_values

CUTOFF = datetime(2026, 3, 23)
ORDER_PAYLOAD = '{"type":"order"}'


@pytest.fixture
def store(folder) -> ModelStore:
    return ModelStore(folder)


def rank_based_auc(labels: list[bool], scores: list[float]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_roc_auc_gives_ties_half_credit(spark):
    choice = random.Random(0).choice
    rows = [(choice([True, False]), choice(range(5)), 1.0) for _ in range(200)]
    auc_df = compute_roc_auc(
        create_local_dataframe(spark, rows, "hit boolean, a int, b double"),
        "hit",
        ["a", "b"],
    )
    expected = rank_based_auc([row[0] for row in rows], [row[1] for row in rows])
    assert collect_sorted_rows(auc_df) == [
        ("a", 200, pytest.approx(expected)),
        ("b", 200, 0.5),
    ]


def test_failure_risk_beats_recent_failure_rate_baseline(spark, large_dir, store):
    sql = """
        SELECT attempt_id, outcome = 'failed',
               coalesce(avg((outcome = 'failed')::INT)
                   OVER (runs ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0)
        FROM task_attempts
        WHERE task_name = 'load' AND try_number = 1 AND outcome IN ('success', 'failed')
        WINDOW job AS (PARTITION BY job_name),
               runs AS (PARTITION BY job_name ORDER BY started_ts, attempt_id)
        QUALIFY count(*) OVER job - row_number() OVER runs < count(*) OVER job // 5
        ORDER BY attempt_id
    """
    holdout_rows = query(large_dir, sql)
    predictions_df = runs.train_failure_risk_model(
        read_table(spark, large_dir, "task_attempts"), store
    )
    risks = collect_sorted_rows(predictions_df, "attempt_id", "failed", "risk")
    assert [row[:2] for row in risks] == [row[:2] for row in holdout_rows]

    labels = [row[1] for row in risks]
    baseline_auc, model_auc = (
        rank_based_auc(labels, [row[2] for row in rows])
        for rows in (holdout_rows, risks)
    )
    assert model_auc > baseline_auc
    assert dict(
        collect_sorted_rows(store.quality.read(), "predictor", "area_under_roc")
    ) == pytest.approx({"baseline": baseline_auc, "risk": model_auc})


def test_failure_risk_does_not_leak_current_or_future_outcomes(
    spark, typical_dir, store
):
    attempts_df = read_table(spark, typical_dir, "task_attempts")
    risks_df = runs.train_failure_risk_model(attempts_df, store)
    holdout_df = attempts_df.join(risks_df.select("attempt_id", "risk"), "attempt_id")
    first_attempt = F.min_by(F.struct("attempt_id", "risk"), "started_ts").alias(
        "first"
    )
    first_risks = dict(
        collect_sorted_rows(
            holdout_df.groupBy("job_name").agg(first_attempt), "first.*"
        )
    )
    is_held_out = F.col("attempt_id").isin(
        collect_sorted_values(risks_df, "attempt_id")
    )
    outcome = F.when(is_held_out, "failed").otherwise(F.col("outcome"))
    relabeled_df = attempts_df.withColumn("outcome", outcome)
    retrained_risks = dict(
        collect_sorted_rows(
            runs.train_failure_risk_model(relabeled_df, store), "attempt_id", "risk"
        )
    )
    assert {
        attempt_id: retrained_risks[attempt_id] for attempt_id in first_risks
    } == pytest.approx(first_risks)


def test_saved_model_reproduces_risk_scores(spark, typical_dir, store):
    attempts_df = read_table(spark, typical_dir, "task_attempts")
    risks = collect_sorted_rows(
        runs.train_failure_risk_model(attempts_df, store), "attempt_id", "risk"
    )
    risk_col = store.load_classifiers()["failure"].probability()
    holdout_df = runs.build_failure_examples(attempts_df).where("is_held_out")
    assert collect_sorted_rows(holdout_df.select("attempt_id", risk_col)) == risks


@pytest.mark.parametrize("tables", ["typical_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, store, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT date_trunc('hour', landed_ts), count(*) FROM event_feed GROUP BY ALL"
    counts = dict(query(data_dir, sql))
    forecast_rows = collect_sorted_rows(
        forecast_week(
            read_table(spark, data_dir, "event_feed"), "landed_ts", CUTOFF, store
        )
    )
    hours = [CUTOFF + timedelta(hours=n) for n in range(168)]
    assert [row[:2] for row in forecast_rows] == [
        (hour, counts.get(hour, 0)) for hour in hours
    ]

    forecast_mae = fmean(
        abs(actual - forecast) for _, actual, forecast in forecast_rows
    )
    baseline_mae = fmean(
        abs(actual - counts.get(hour - timedelta(7), 0))
        for hour, actual, _ in forecast_rows
    )
    assert forecast_mae < baseline_mae
    assert dict(collect_sorted_rows(store.quality.read())) == pytest.approx(
        {"forecast": forecast_mae, "baseline": baseline_mae}
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, store
):
    def count_at(hour_offset: int) -> int:
        return 500 if hour_offset in (-50, 7) else 80 if hour_offset % 168 == 30 else 10

    timestamps = [
        (CUTOFF + timedelta(hours=n),)
        for n in range(-504, 24)
        for _ in range(count_at(n))
    ]
    forecast_df = forecast_week(
        create_local_dataframe(spark, timestamps, "at timestamp_ntz"),
        "at",
        CUTOFF,
        store,
    )
    expected = [80 if hour_offset == 30 else 10 for hour_offset in range(168)]
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        expected, rel=0.03
    )


def test_forecast_uses_all_twelve_weeks_without_zero_filling_to_outlier_timestamp(
    spark, store
):
    def fit_model_params(oldest_week_rate: int) -> list[tuple]:
        rates = {
            n: oldest_week_rate if n < -11 * 168 else 4 for n in range(-12 * 168, 0)
        }
        timestamps = [
            (CUTOFF + timedelta(hours=n),)
            for n, rate in rates.items()
            for _ in range(rate)
        ]
        df = create_local_dataframe(
            spark, [*timestamps, (CUTOFF.replace(year=1970),)], "at timestamp_ntz"
        )
        forecast_week(df, "at", CUTOFF, store)
        return collect_sorted_rows(
            store.model.read().select("typical", "growth").distinct()
        )

    ((steady_typical, steady_growth),), ((_, growth),) = fit_model_params(
        4
    ), fit_model_params(1)
    assert (steady_typical, steady_growth) == (4, pytest.approx(0, abs=1e-9))
    assert growth > 1e-4


@pytest.mark.parametrize("tables", ["typical_dir", "large_dir"])
def test_propensity_score_beats_order_count_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT client_id,
               count(*) FILTER (event_ts::DATE BETWEEN '2026-03-23' AND '2026-03-29') > 0,
               count(*) FILTER (event_ts < '2026-03-23')
        FROM scored_clients
        LEFT JOIN (FROM src_events WHERE try(payload ->> 'type') = 'order') USING (client_id)
        GROUP BY ALL ORDER BY ALL
    """
    ground_truth = query(data_dir, sql)
    scored_rows = collect_sorted_rows(learn_client_score(spark, data_dir))
    assert [row[:2] for row in scored_rows] == [row[:2] for row in ground_truth]
    labels = [row[1] for row in ground_truth]
    baseline_auc, model_auc = (
        rank_based_auc(labels, [row[2] for row in rows])
        for rows in (ground_truth, scored_rows)
    )
    assert model_auc > baseline_auc

    ranked_rows = sorted(scored_rows, key=lambda row: (-row[2], row[0]))
    assert [row[3:] for row in ranked_rows] == [
        (n % 6 + 1, n % 6 in (0, 3, 5)) for n in range(len(ranked_rows))
    ]


def test_propensity_score_ignores_events_at_or_after_cutoff(spark, typical_dir, store):
    clients_df, events_df = (
        read_table(spark, typical_dir, name)
        for name in ("scored_clients", "src_events")
    )
    scores_with_future, scores_without_future = (
        dict(
            collect_sorted_rows(
                train_propensity_model(clients_df, df, CUTOFF, store),
                "client_id",
                "propensity",
            )
        )
        for df in (
            events_df,
            events_df.where(F.col("event_ts") < timestamp_literal(CUTOFF)),
        )
    )
    assert scores_with_future == pytest.approx(scores_without_future)


def test_uplift_model_targets_clients_who_respond_to_treatment(spark, store):
    # Synthetic campaign in which contact only affects clients with a prior visit.
    rand = random.Random(0).random
    client_count = 6_000
    visitors = {key for key in range(client_count) if rand() < 0.5}
    treated_visitors = {key for key in visitors if key % 6 in (0, 3, 5)}
    buyers = [
        key
        for key in range(client_count)
        if rand() < (0.6 if key in treated_visitors else 0.2)
    ]
    rows = [(0, CUTOFF - timedelta(3), "{}", CUTOFF, key) for key in visitors]
    rows += [(0, CUTOFF, ORDER_PAYLOAD, CUTOFF, key) for key in buyers]
    clients_df = create_local_dataframe(
        spark,
        [(n, Decimal(50), "UTC") for n in range(client_count)],
        SCHEMAS["scored_clients"],
    )

    predictions_df = train_uplift_model(
        clients_df,
        create_local_dataframe(spark, rows, SCHEMAS["src_events"]),
        CUTOFF,
        store,
    )
    for key, uplift in collect_sorted_rows(predictions_df, "client_id", "uplift"):
        assert uplift == pytest.approx(0.4 if key in visitors else 0, abs=0.07)
    targets = set(collect_sorted_values(predictions_df.where("is_target"), "client_id"))
    assert len(targets) <= client_count / 2 and len(targets & visitors) > 0.95 * len(
        visitors
    )
    effects = dict(collect_sorted_rows(store.quality.read(), "audience", "effect"))
    assert effects == pytest.approx({"targets": 0.4, "everyone": 0.2}, abs=0.08)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("plan", "column", "least", "most"),
    [
        (learn_run_failure, "risk", 0, 1),
        (learn_client_score, "propensity", 0, 1),
        (learn_contact_uplift, "uplift", -1, 1),
        (forecast_change_volume, "forecast_records", 0, 1_000),
    ],
)
def test_predictions_stay_in_range_on_sparse_data(
    spark, request, tables, plan, column, least, most
):
    predictions = collect_sorted_values(
        plan(spark, request.getfixturevalue(tables)), column
    )
    assert all(least <= value <= most for value in predictions)
