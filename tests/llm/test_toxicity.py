"""Weak supervision of the toxicity classifier. The abusive texts are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelsync.llm.queries import toxicity_scores
from keelsync.llm.tables import read_table
from keelsync.llm.toxicity.classifier import fit_toxicity, score_toxicity
from keelsync.llm.toxicity.label_model import fit_label_model
from keelsync.llm.toxicity.voters import DEFAULT_LABELING_FUNCTIONS, LabelingEnsemble
from keelsync.session import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_labeling_functions_match_whole_words_stems_and_patterns():
    ensemble = LabelingEnsemble(DEFAULT_LABELING_FUNCTIONS)
    texts = ["You are such an IDIOT!!!", "idiotic trashcan", "Thanks.", ""]
    votes = ensemble.votes(ensemble.ballots(pa.array(texts)))
    assert [set(np.compress(row, ensemble.names)) for row in votes] == [
        {"name_calling", "accusation", "outburst"},
        {"name_calling"},
        {"courtesy", "no_toxic_term"},
        {"no_toxic_term"},
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.25
    vote_probs = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.02, 0.05, 0.03, 0.3, 0.7]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)])
    predicts_toxic = np.array([True, True, True, True, False, True])

    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), predicts_toxic
    )
    true_accuracies = (votes * (is_toxic[:, None] == predicts_toxic)).sum(
        axis=0
    ) / votes.sum(axis=0)
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.06)
    assert model.correlations()[3, 5] > 0.9 > 0.15 > abs(model.correlations()[0, 1])
    majority_preds = votes @ np.where(predicts_toxic, 1, -1) > 0
    model_preds = model.posterior(votes) > 0.5
    assert (model_preds == is_toxic).mean() > 0.93 > (majority_preds == is_toxic).mean()


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = [
        "stupid idiot zorg",
        "scum moron zorg",
        "pathetic trash zorg",
        "worthless loser zorg",
    ]
    rows = [
        (n, generate_prose(n) + f" {insults[n % 4]}" * (n % 5 == 0)) for n in range(400)
    ]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, []))
    unseen_df = documents(
        spark, enumerate([generate_prose(999), generate_prose(999) + " zorg"])
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        score_toxicity(unseen_df, model), "doc_id", "score"
    )
    assert clean_score < 0.05 and toxic_score > 0.3


def test_classifier_learns_new_stem_from_labels_and_scores_edge_cases(spark):
    rows = [
        (n, generate_prose(n) + f" Zorg{WORDS[n % 49]}" * (n % 6 == 0))
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(200)] + [
        (None, 1),
        (0, None),
        (9_999, 1),
    ]
    corpus_df = with_clashing_columns(
        documents(spark, [*rows, *rows[:5], *enumerate(EDGE_CASE_TEXTS, 700)])
    )
    model = fit_toxicity(
        corpus_df, make_labels_df(spark, labels), max_training_rows=360
    )

    toxic_texts = ["zorgxyz", generate_prose(1, 100_000) + " zorgxyz"]
    unseen_df = documents(
        spark,
        [
            (None, text)
            for text in [*toxic_texts, *EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
        ],
    )
    scored_rows = score_toxicity(with_clashing_columns(unseen_df), model).collect()
    assert all(
        (row.score >= 0.3) == (row.text in toxic_texts) and 0 < row.score < 1
        for row in scored_rows
    )
    assert preserves_clashing_columns(scored_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    corpus = [
        (n, generate_prose(n) + " zorg" * (n % 5 == 0), None, None, None)
        for n in range(200)
    ]

    def compute_scores(flipped_ids: set[int], dir_name: str) -> list[tuple]:
        labels = [
            (n, None, int((n % 5 == 0) != (n in flipped_ids))) for n in range(200)
        ]
        tables = {"documents": corpus, "labels": labels}
        return collect_sorted_rows(
            toxicity_scores(spark, write_corpus(spark, tmp_path / dir_name, tables))
        )

    baseline = compute_scores(set(), "honest")
    assert baseline == compute_scores(
        {doc_id for doc_id, held_out, *_ in baseline if held_out}, "flipped"
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    scored_df = toxicity_scores(spark, large_dir).join(labels_df, "doc_id")
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    metrics_df = scored_df.filter("held_out").agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    )
    precision, recall = metrics_df.first()
    assert precision > 0.9 and recall > 0.85


def test_lexicon_keeps_all_predictive_terms_regardless_of_rank(spark):
    strong_terms = [f"{n:04d}w" for n in range(2_500)]
    texts = [
        " ".join(Random(n).sample(strong_terms, len(strong_terms))) for n in range(12)
    ]
    texts += [generate_prose(n) + " zorg" * (n < 6) for n in range(200)]
    labels_df = make_labels_df(spark, [(n, int(n < 18)) for n in range(len(texts))])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert {*strong_terms, "zorg"} <= set(model.lexicon.terms)


@pytest.mark.parametrize("changed_words", [0, 90])
def test_exact_and_near_duplicates_of_long_toxic_text_count_once(spark, changed_words):
    benign_words = [f"{n:04d}w" for n in range(3_000)]
    insults = ["zorg", "quux", "xyph"]

    def make_duplicate(seed: int) -> str:
        changed = set(Random(seed).sample(benign_words, changed_words))
        return " ".join(
            f"{seed}v{word}" if word in changed else word for word in benign_words
        )

    texts = [
        generate_prose(n) + f" {insults[n % 3]}" * (n % 10 == 0) for n in range(300)
    ]
    texts += map(make_duplicate, range(150))
    labels = [(n, int(n % 10 == 0 or n >= 300)) for n in range(450) if n % 7]
    model = fit_toxicity(
        documents(spark, enumerate(texts)), make_labels_df(spark, labels)
    )

    suffixes = [*insults, "", " ".join(benign_words[:500])]
    unseen_df = documents(
        spark, enumerate(f"{generate_prose(999)} {suffix}" for suffix in suffixes)
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(unseen_df, model), "doc_id", "score"
        )
    ]
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.05


def test_training_sample_is_deduplicated(spark):
    texts = [generate_prose(n) + f" {n % 5}zorg" * (n < 25) for n in range(150)] + [
        generate_prose(999)
    ] * 3_000
    labels_df = make_labels_df(spark, [(n, int(n < 25)) for n in range(len(texts))])
    model = fit_toxicity(
        documents(spark, enumerate(texts)), labels_df, max_training_rows=320
    )
    assert {f"{n}zorg" for n in range(5)} <= set(model.lexicon.terms)
