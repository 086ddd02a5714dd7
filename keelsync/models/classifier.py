"""Logistic regression training and evaluation shared by the modules in this package."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.operators.ordering import SlicedOrder, sum_before

_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Self:
        """Fit to a boolean `label_col`. If a class is missing, learn only the smoothed base rate."""
        positives, negatives = examples.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vectors = examples.select(
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=50, tol=1e-5).fit(
            vectors
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.tolist(), strict=True)),
        )

    def probability(self) -> Column:
        # Sum in a fixed order so a reloaded model gives the same doubles as the fitted one.
        terms = (
            F.col(name).cast("double") * self.weights[name]
            for name in sorted(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def compute_roc_auc(
    predictions: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC of each score column, or null if either class is missing.

    AUC is the probability that a positive row scores above a negative one, with ties counting half.
    """
    scores = predictions.select(
        label_col, *(F.col(name).cast("double") for name in score_cols)
    ).unpivot(label_col, score_cols, "predictor", "score")
    counts_by_score = scores.groupBy("predictor", "score").agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    concordant_pairs = F.col("positives") * (
        F.col("lower_negatives") + F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        SlicedOrder(scores, ["score"], ["predictor"])
        .measure(counts_by_score, lower_negatives=sum_before(F.col("negatives")))
        .groupBy("predictor")
        .agg(
            (F.sum("positives") + F.sum("negatives")).alias("examples"),
            F.try_divide(F.sum(concordant_pairs), total_pairs).alias("area_under_roc"),
        )
    )
