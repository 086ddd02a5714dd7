"""A linear toxicity classifier trained on probabilistic labels from labeling functions (LFs)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    Columns,
    sample_ids,
    clean_text,
    get_sampled_texts,
    with_computed_columns,
)
from keelsync.llm.common.labels import get_consistent_labels
from keelsync.llm.common.optimize import minimize, sigmoid
from keelsync.llm.toxicity.copies import (
    NearDuplicates,
    find_near_duplicates,
    with_minhash,
)
from keelsync.llm.toxicity.label_model import LabelModel, fit_label_model
from keelsync.llm.toxicity.lexicon import (
    Lexicon,
    TextTerms,
    mine_lexicon,
    find_false_positive_terms,
    find_predictive_terms,
)
from keelsync.llm.toxicity.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingEnsemble,
    LabelingFunction,
    build_mined_labeling_functions,
    get_toxic_terms,
)
from keelsync.session import create_local_dataframe, materialize, ensure_min_partitions

MAX_TRAINING_ROWS = 40_000

_EXAMPLE_SCHEMA = "text string, target double, weight double"
_RIDGE_PENALTY = 0.03
_PRIOR_LOG_ODDS = -3.0
_ITERATIONS = 300


class ToxicityModel(NamedTuple):
    """A logistic regression over terms, with the LF ensemble and label model used to train it."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    panel: LabelingEnsemble
    label_model: LabelModel


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model from documents, LFs and `labels` (`doc_id`, `toxic`), which may be empty.

    1. Use labelled texts to prune the LF lexicons and mine new ones, which cover other languages.
    2. Apply the LFs to every document and fit the label model to their votes.
    3. Fit the classifier to the known label where available, otherwise to the model's posterior.

    Steps 1 and 3 use at most `max_training_rows` distinct texts, half of them sampled from the
    labelled ones. Every step deduplicates texts and downweights near-duplicates. With no training
    signal, the model gives every text the same low score.
    """
    texts = documents.select(
        "doc_id", clean_text(), F.xxhash64(clean_text()).alias("text_hash")
    )
    text_labels = materialize(_aggregate_labels_by_text(texts, labels))
    hashed_sample = materialize(
        with_minhash(_sample_training_rows(texts, text_labels, max_training_rows))
    )
    near_duplicates = find_near_duplicates(hashed_sample)
    sample = near_duplicates.with_weights(ensure_min_partitions(hashed_sample))

    labelled = sample.filter(F.isnotnull("target"))
    false_positives = find_false_positive_terms(labelled, get_toxic_terms(lfs))
    lfs = [lf.without(false_positives) for lf in lfs] + build_mined_labeling_functions(
        mine_lexicon(labelled)
    )
    ensemble = LabelingEnsemble(lfs)
    label_model = _fit_corpus_label_model(
        ensemble, ensure_min_partitions(texts), text_labels, near_duplicates
    )

    examples = materialize(_with_posteriors(sample, ensemble, label_model))
    predictive_terms = find_predictive_terms(examples)
    # Add a single-term example for each LF term that is rare in the sample, so it gets a weight too.
    rare_terms = sorted(set(get_toxic_terms(lfs)).difference(predictive_terms))
    synthetic_rows = [(term.replace("*", "x"), None, 1.0) for term in rare_terms]
    synthetic_examples = create_local_dataframe(
        texts.sparkSession, synthetic_rows, _EXAMPLE_SCHEMA
    )
    examples = examples.union(
        _with_posteriors(synthetic_examples, ensemble, label_model)
    )
    lexicon = Lexicon(predictive_terms + rare_terms)
    return ToxicityModel(
        lexicon, *_fit_weights(lexicon, examples), ensemble, label_model
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic.

    The score depends only on the text, so duplicate rows get the same score and no shuffle is
    needed. Null or empty text gets the same score as text with no predictive terms.
    """
    lexicon = model.lexicon
    weights = model.weights
    bias = model.bias

    def score_batch(texts: pa.Array) -> Columns:
        text_indices, term_ids = lexicon.find(TextTerms(texts))
        return {
            "score": sigmoid(
                bias + np.bincount(text_indices, weights[term_ids], len(texts))
            )
        }

    return with_computed_columns(documents, score_batch, "score double", clean_text())


def _aggregate_labels_by_text(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean label of each labelled `text_hash` as `target`."""
    labelled = texts.select("doc_id", "text_hash").join(
        get_consistent_labels(labels, "toxic"), "doc_id"
    )
    # Rounding limits the number of (ballot, target) groups that the label model is fitted on.
    target = F.round(F.avg(F.col("label").cast("double")), 2)
    return labelled.groupBy("text_hash").agg(target.alias("target"))


def _sample_training_rows(
    texts: DataFrame, text_labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample distinct `text` values with their `target`, which is null if unlabelled."""
    distinct_hashes = materialize(texts.select("text_hash").distinct())
    labelled_ids, corpus_ids = (
        sample_ids(df, "text_hash", max_rows // 2)
        for df in (text_labels, distinct_hashes)
    )
    ids = materialize(labelled_ids.union(corpus_ids))
    labels = F.broadcast(text_labels.join(F.broadcast(ids), "text_hash", "left_semi"))
    return (
        get_sampled_texts(texts, ids, "text")
        .join(labels, "text_hash", "left")
        .select("text", "target")
    )


def _with_posteriors(
    sample: DataFrame, ensemble: LabelingEnsemble, label_model: LabelModel
) -> DataFrame:
    def predict_batch(texts: pa.Array) -> Columns:
        return {
            "posterior": label_model.posterior(ensemble.votes(ensemble.ballots(texts)))
        }

    predictions = with_computed_columns(
        sample, predict_batch, "posterior double", F.col("text")
    )
    return predictions.select(
        "text", F.coalesce("target", "posterior").alias("target"), "weight"
    )


def _fit_corpus_label_model(
    ensemble: LabelingEnsemble,
    texts: DataFrame,
    text_labels: DataFrame,
    near_duplicates: NearDuplicates,
) -> LabelModel:
    def apply_lfs(chunk: pa.Array) -> Columns:
        return {"ballot": ensemble.ballots(chunk)}

    text_votes = (
        with_computed_columns(
            with_minhash(texts), apply_lfs, "ballot bigint", F.col("text")
        )
        .select("text_hash", "ballot", "marks")
        .distinct()
        .join(text_labels, "text_hash", "left")
    )
    vote_counts = (
        near_duplicates.with_weights(text_votes)
        .groupBy("ballot", "target")
        .agg(_rounded_sum("weight"))
    )
    table = vote_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    vote_masks, labels, counts = (column.to_numpy() for column in table.columns)
    return fit_label_model(
        ensemble.votes(vote_masks), counts, labels, ensemble.says_toxic
    )


def _fit_weights(lexicon: Lexicon, examples: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on soft labels, pre-aggregating texts with the same terms."""
    grouped = lexicon.with_terms(examples).groupBy("terms")
    toxic_weight = F.col("weight") * F.col("target")
    table = grouped.agg(
        _rounded_sum("weight").alias("texts"), _rounded_sum(toxic_weight).alias("toxic")
    )
    table = table.withColumn("order", F.xxhash64("terms")).toArrow().sort_by("order")
    offsets, term_ids = ragged.from_arrow(table["terms"].combine_chunks())
    rows = ragged.owners(offsets)
    counts = table["texts"].to_numpy()
    toxic_counts = table["toxic"].to_numpy()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            _PRIOR_LOG_ODDS
            + params[-1]
            + np.bincount(rows, params[term_ids], len(counts))
        )
        errors = counts * sigmoid(log_odds) - toxic_counts
        gradient = np.append(
            np.bincount(term_ids, errors[rows], len(params) - 1), errors.sum()
        )
        loss = counts @ np.logaddexp(0, log_odds) - toxic_counts @ log_odds
        return (
            loss + _RIDGE_PENALTY * params @ params / 2,
            gradient + _RIDGE_PENALTY * params,
        )

    params = minimize(
        loss_and_gradient, len(lexicon.terms) + 1, _ITERATIONS, tolerance=1e-7
    )
    return params[:-1], _PRIOR_LOG_ODDS + float(params[-1])


def _rounded_sum(values: Column | str) -> Column:
    """Sum `values`, rounding away floating-point differences caused by row order."""
    return F.round(F.sum(values), 6)
