"""Client models: next-week order propensity and campaign uplift."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions.clock import timestamp_literal
from keelsync.functions.hashing import is_sampled
from keelsync.models.classifier import Classifier, compute_roc_auc
from keelsync.models.store import ModelStore
from keelsync.operators.ordering import group_size
from keelsync.operators.outcomes import with_orders
from keelsync.operators.split import SplitRule, rank_clients
from keelsync.session import materialize, run_concurrently

_WEEK = timedelta(days=7)
_FEATURES = ["score", "log_orders", "log_recent_orders", "log_other_events"]


def build_weekly_examples(
    clients: DataFrame, events: DataFrame, cutoffs: dict[str, datetime]
) -> DataFrame:
    """Add one struct column per named cutoff, computed in a single pass over the events.

    Each struct holds the client's features from before the cutoff and the `ordered` label, which
    is true if the client ordered in the week starting at the cutoff.
    """
    event_ts = F.col("event_ts")
    is_order = F.col("is_order")

    def count_events(cutoff: datetime) -> Column:
        is_past = event_ts < timestamp_literal(cutoff)
        return F.struct(
            F.count_if(is_order & is_past).alias("orders"),
            F.count_if(
                is_order & is_past & (event_ts >= timestamp_literal(cutoff - _WEEK))
            ).alias("recent_orders"),
            F.count_if(~is_order & is_past).alias("other_events"),
            F.count_if(
                is_order & ~is_past & (event_ts < timestamp_literal(cutoff + _WEEK))
            ).alias("next_orders"),
        )

    def build_example(name: str) -> Column:
        counts = F.col(name)
        # Clip scores to their expected 0-100 range so that a few outliers do not distort the fit.
        score = F.least(
            F.greatest(F.col("client_score").cast("double"), F.lit(0)), F.lit(100)
        )
        return F.struct(
            score.alias("score"),
            *(
                F.log1p(F.zeroifnull(counts[field])).alias(f"log_{field}")
                for field in ("orders", "recent_orders", "other_events")
            ),
            (F.zeroifnull(counts["next_orders"]) > 0).alias("ordered"),
        )

    activity = (
        with_orders(events.filter(F.isnotnull("client_id")))
        .groupBy("client_id")
        .agg(*(count_events(cutoff).alias(name) for name, cutoff in cutoffs.items()))
    )
    joined = clients.join(activity, "client_id", "left")
    return joined.withColumns({name: build_example(name) for name in cutoffs})


def train_propensity_model(
    clients: DataFrame, events: DataFrame, cutoff: datetime, store: ModelStore
) -> DataFrame:
    """Return each client's order `propensity` and `ordered` label for the week from `cutoff`.

    The model is trained on labels from the week before the cutoff and features from before that
    week, then scores the following week. The stored ROC AUC compares it with a baseline of prior
    order counts.
    """
    cutoffs = {"past": cutoff - _WEEK, "coming": cutoff}
    examples = materialize(build_weekly_examples(clients, events, cutoffs))
    model = Classifier.fit(examples.select("past.*"), _FEATURES, "ordered")
    store.save_classifiers(propensity=model)
    scored = examples.select("client_id", "coming.*").withColumn(
        "propensity", model.probability()
    )
    evaluation = scored.withColumnRenamed("log_orders", "baseline")
    store.quality.replace(
        compute_roc_auc(evaluation, "ordered", ["propensity", "baseline"])
    )
    return store.predictions.replace(
        scored.select("client_id", "ordered", "propensity")
    )


def train_uplift_model(
    clients: DataFrame,
    events: DataFrame,
    campaign_start: datetime,
    store: ModelStore,
    rule: SplitRule = SplitRule(),
    test_fraction: float = 0.3,
) -> DataFrame:
    """Estimate how much a contact raises each client's order probability in the campaign week.

    The split balances the treatment (contact) and control (holdout) groups, so one model is fitted
    per group and `uplift` is the difference between their predictions. `is_target` flags the
    clients to contact next: those with the highest positive uplift, up to the rule's contact
    fraction. The stored quality metric is the observed uplift among the `is_test` clients, who are
    excluded from training. It is reported for the targets and, as a baseline, for all test clients.
    """
    weekly = build_weekly_examples(
        rule.deal(rank_clients(clients)), events, {"week": campaign_start}
    )
    is_test = is_sampled("client_id", test_fraction, seed="uplift").alias("is_test")
    examples = materialize(weekly.select("client_id", "is_contact", is_test, "week.*"))

    def fit_group(is_contact: bool) -> Classifier:
        train_set = examples.filter(
            ~F.col("is_test") & (F.col("is_contact") == is_contact)
        )
        return Classifier.fit(train_set, _FEATURES, "ordered")

    treatment_model, control_model = run_concurrently(
        clients.sparkSession, fit_group, [True, False]
    )
    store.save_classifiers(contacted=treatment_model, left_alone=control_model)
    scored = examples.withColumns(
        {
            "rate_if_contacted": treatment_model.probability(),
            "rate_if_left_alone": control_model.probability(),
            "uplift": treatment_model.probability() - control_model.probability(),
        }
    ).drop(*_FEATURES)
    in_budget = F.col("rn") * rule.groups <= F.col("clients_in_all") * len(
        rule.contact_groups
    )
    predictions = store.predictions.replace(
        rank_clients(scored, "uplift", clients_in_all=group_size())
        .withColumn("is_target", in_budget & (F.col("uplift") > 0))
        .drop("rn", "clients_in_all")
    )
    store.quality.replace(_compute_observed_uplift(predictions.filter("is_test")))
    return predictions


def _compute_observed_uplift(test_set: DataFrame) -> DataFrame:
    """Compute the treatment minus control order rate, for the targets and for all clients."""
    audiences = F.array_compact(
        F.array(F.lit("everyone"), F.when(F.col("is_target"), "targets"))
    )
    treatment, control = (
        F.when(F.col("is_contact") == flag, F.col("ordered").cast("int"))
        for flag in (True, False)
    )
    variance = sum(
        F.try_divide(F.var_pop(group), F.count(group)) for group in (treatment, control)
    )
    return (
        test_set.withColumn("audience", F.explode(audiences))
        .groupBy("audience")
        .agg(
            F.count("*").alias("clients"),
            (F.avg(treatment) - F.avg(control)).alias("effect"),
            F.sqrt(variance).alias("std_error"),
        )
    )
