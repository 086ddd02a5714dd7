"""Tests for secret scanning. All credentials in this file are fake."""

from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from keelsync.llm.queries import secret_scan
from keelsync.llm.secret_scan.crf import (
    OUTSIDE,
    TAGS,
    LinearChainCrf,
    forward_backward,
    viterbi,
)
from keelsync.llm.secret_scan.examples import generate_training_examples
from keelsync.llm.secret_scan.features import (
    FEATURE_COUNT,
    iter_feature_columns,
    tokenize,
)
from keelsync.llm.secret_scan.patterns import find_pattern_spans
from keelsync.llm.secret_scan.scanner import (
    find_secrets,
    fit_secret_tagger,
    predict_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)

HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def tagger(spark) -> LinearChainCrf:
    docs_df = documents(spark, [(n, generate_prose(n)) for n in range(50)])
    return fit_secret_tagger(generate_training_examples(docs_df, 700))


def brute_force_path_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise([OUTSIDE, *path, OUTSIDE]))
        for path in product(TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 API_Key\' : "abc.de"', [("assign", 14, 20)]),
        ("password=abcde paſſword=abcdef password\t=abcdef", []),
        ("token=token: abcdefgh", []),
        (f"token={HEX}", [("assign", 6, 30), ("hex", 6, 30)]),
        (
            f"{HEX[1:]} x{HEX}f AKIA{'A' * 15} AKIA{'7' * 16}",
            [("hex", 25, 50), ("access", 71, 91)],
        ),
    ],
)
def test_patterns_match_expected_spans(text, expected):
    assert find_pattern_spans(pa.array([text])) == [expected]


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 7, 12])
    path_scores = [
        brute_force_path_scores(emissions[start:end], transitions)
        for start, end in pairwise(offsets)
    ]
    expected_tags = [
        tag for scores in path_scores for tag in max(scores, key=scores.get)
    ]
    assert viterbi(emissions, transitions, offsets).tolist() == expected_tags

    log_partition, marginals, transition_counts = forward_backward(
        emissions[7:, None], transitions
    )
    path_probs = {
        path: np.exp(score - log_partition) for path, score in path_scores[2].items()
    }
    assert sum(path_probs.values()) == pytest.approx(1)
    assert marginals[2, 0, 1] == pytest.approx(
        sum(p for path, p in path_probs.items() if path[2] == 1)
    )
    assert transition_counts[1, 2] == pytest.approx(
        sum(p * list(pairwise(path)).count((1, 2)) for path, p in path_probs.items())
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruned_decoding_matches_full_viterbi(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(400, 3)) * 4 + [seed / 2, 0, 0]
    model = LinearChainCrf(None, rng.normal(size=(3, 3)) * 2)
    offsets = np.array([0, 1, 150, 400])
    unpruned_tags = viterbi(emissions, model.transitions, offsets)
    assert (model.decode(emissions, offsets) == unpruned_tags).all()


def test_batched_features_match_per_text_features():
    texts = [
        "my password",
        "Abc123xyz",
        "",
        "=",
        "key: x9",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    batched = np.stack(list(iter_feature_columns(tokenize(texts))))
    per_text = np.hstack(
        [np.stack(list(iter_feature_columns(tokenize([text])))) for text in texts]
    )
    assert (
        batched == per_text
    ).all() and 0 < batched.min() <= batched.max() < FEATURE_COUNT


@pytest.mark.parametrize(
    ("context", "secret"),
    [
        ("Deploy with {} and restart.", "ghp_aB3dE9fGh1JkL2mN0pQrS7tUvW4xYz56"),
        ("curl -H 'Authorization: Bearer {}' now", "Zx81LmQp0aT5vR7uWc2YbN4dHs6KjE9g"),
        ("my password is {} so keep it", "Hunter2024"),
        (
            "def f(x):\n    api = '{}'\n    return x",
            "sk-Qw12ErTy34UiOp56AsDf78GhJk90LzXc",
        ),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, context, secret):
    text = context.format(secret)
    assert find_pattern_spans(pa.array([text])) == [[]]
    (spans,) = predict_spans(tokenize([text]), tagger)
    assert [text[span.start : span.end] for span in spans] == [secret]


def test_tagger_ignores_prose_and_hard_negatives(tagger):
    texts = [generate_prose(seed, 300) for seed in range(1_000, 1_100)]
    texts += [
        "The key is under the mat. See getElementById(x), version 1.2.3 of 2026-01-05."
    ]
    assert not any(predict_spans(tokenize(texts), tagger))


def test_scans_full_text_and_preserves_pattern_matches(spark, tagger):
    long_text = generate_prose(0, 150_000)
    rows = [
        (1, f"{long_text} token={HEX} and ghp_aB3dE9fGh1JkL2mN0pQrS7tUvW4xYz56")
    ] * 2
    docs_df = with_clashing_columns(
        documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS])
    )
    result_rows = find_secrets(docs_df, tagger).orderBy("doc_id").collect()
    relative_spans = [
        [
            (kind, start - len(long_text), end - len(long_text))
            for kind, start, end in row.secrets
        ]
        for row in result_rows
    ]
    expected = [("assign", 7, 31), ("hex", 7, 31), ("tagged", 36, 72)]
    assert relative_spans == [[]] * len(EDGE_CASE_TEXTS) + [expected] * 2
    assert preserves_clashing_columns(result_rows)


def test_reported_spans_and_digest_include_assignment_key(spark, tmp_path):
    text = f"🙂 Token = '{HEX}' passwd=short api_key:AKIA{'7' * 16}"
    data_dir = write_corpus(
        spark, tmp_path, {"documents": [(1, text, None, None, None)]}
    )
    (row,) = secret_scan(spark, data_dir).collect()
    expected_spans = ["assign:2:35", "hex:11:35", "assign:50:78", "access:58:78"]
    assert [
        span for span in row.spans.split(",") if not span.startswith("tagged")
    ] == expected_spans
    assert row[1:5] == (2, 1, 1, sha256(",".join(expected_spans).encode()).hexdigest())
