"""Tests for quality rules, using synthetic texts.

Text statistics are compared with a pure Python reference, and learned rules are evaluated on
held-out rows.
"""

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelsync.llm.quality.decision_list import Condition, Rule, first_match, learn_rules
from keelsync.llm.quality.rules import fit_quality_rules, apply_quality_rules
from keelsync.llm.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_cover_full_text_without_crossing_document_boundaries(spark):
    rng = Random(0)
    fragments = ["a", "a", "a", "b", "a\n", "#é\r\n", "\n \n"]
    texts = [" ".join(rng.choices(fragments, k=size)) for size in range(70)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_prose(1, 12)] * 3,
        generate_prose(2, 90_000) + " " + generate_prose(2, 500),
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    result_rows = apply_quality_rules(
        docs_df.withColumn("KEPT", F.lit("replaced")), []
    ).collect()
    assert len(result_rows) == len(texts) and preserves_clashing_columns(result_rows)
    for row in result_rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == counts(row.text or "")
        assert row.kept is not row.base_failed


def test_base_rules_at_threshold_boundaries(spark):
    word_lists = [
        WORDS[:19],
        WORDS[:20],
        WORDS[:51] + WORDS[:9],
        WORDS[:50] + WORDS[:9],
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(map(" ".join, word_lists))), []
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6_000, 3)), columns=["a", "b", "c"])
    is_bad = ((features.a > 0.7) & (features.b <= 0.5) | (features.c > 0.9)).to_numpy()
    noisy_labels = is_bad ^ (rng.random(len(features)) < 0.02)
    rules = learn_rules(features[:4_000], noisy_labels[:4_000], margin=0)
    is_rejected = np.any([rule.holds(features[4_000:]) for rule in rules], axis=0)
    assert (is_rejected == is_bad[4_000:]).mean() > 0.985
    assert len(rules) <= 6


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_uninformative_features(labels):
    assert (
        learn_rules(pd.DataFrame({"a": np.ones(len(labels))}), np.array(labels, bool))
        == []
    )


def test_first_matching_rule_determines_reason(spark):
    above_two = Condition("n", True, 2)
    rules = [Rule((above_two, Condition("n", False, 3))), Rule((above_two,))]
    reasons_df = spark.range(2, 5).withColumn(
        "reason", first_match(rules, {"n": F.col("id")})
    )
    assert collect_sorted_rows(reasons_df) == [
        (2, None),
        (3, "n > 2 and n <= 3"),
        (4, "n > 2"),
    ]


def test_learned_rules_drop_low_quality_and_keep_prose_on_holdout_set(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_training_rows=1_500
    )
    holdout_df = apply_quality_rules(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    retention_df = (
        holdout_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(kept)")))
    )
    (_, low_quality_retention), (_, prose_retention) = collect_sorted_rows(retention_df)
    assert low_quality_retention < 0.05 and prose_retention > 0.995
