"""Tests for half-passage matrix products against direct computation, using synthetic texts."""

import numpy as np
import pytest

from keelsync.llm.common.terms import Tokens
from keelsync.llm.decontamination.halves import PassageProduct, ProductBounds
from keelsync.llm.decontamination.latent import GramProduct, project
from keelsync.llm.decontamination.passages import PassageShape, TfIdf
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

TEXTS = [
    *(generate_prose(n, 5 * n) for n in range(300)),
    *(text or "" for text in EDGE_CASE_TEXTS),
    "ba " * 500,
]


def make_tf_idf(passage_length: int) -> TfIdf:
    idf = np.append(np.random.default_rng(0).uniform(1, 12, 4_096), 0).astype(
        np.float32
    )
    return TfIdf(PassageShape(passage_length, 4_096), idf, 0)


def compute_both_products(
    tf_idf, basis, texts, scales
) -> tuple[np.ndarray, np.ndarray]:
    passages = tf_idf.shape.cut(Tokens(texts))
    passage_product = PassageProduct(tf_idf, basis)
    reference_product = GramProduct(basis)
    passage_product.add(passages, scales[passages.owners])
    reference_product.add(
        passages.features,
        tf_idf.weigh(passages.features) * scales[passages.owners, None],
    )
    return passage_product.finish(), reference_product.total


@pytest.mark.parametrize("words", [2, 5, 32, 70])
def test_passage_product_matches_reference_within_bfloat16_epsilon(words):
    basis = np.random.default_rng(1).normal(size=(4_097, 21)) * [
        0,
        *np.logspace(-3, 1, 20),
    ]
    actual, expected = compute_both_products(
        make_tf_idf(words), basis, TEXTS, np.ones(len(TEXTS))
    )
    assert (
        np.linalg.norm(actual - expected, axis=0)
        <= 2**-7 * np.linalg.norm(expected, axis=0)
    ).all()


@pytest.mark.parametrize("scale", [1e-3, 1e3])
def test_preserves_precision_with_extreme_text_weights(scale):
    tf_idf = make_tf_idf(32)
    texts = [" ".join(f"{letter}{n % 40}" for n in range(20_000)) for letter in "abbc"]
    basis = np.random.default_rng(1).normal(size=(4_097, 16))
    actual, expected = compute_both_products(
        tf_idf, basis, texts, np.array([scale, 1, 1, 1])
    )
    assert (
        np.linalg.norm(actual - expected, axis=1)
        <= 2**-7 * np.linalg.norm(expected, axis=1)
    ).all()


@pytest.mark.parametrize("different", [1, 2, 32])
def test_worst_case_sums_do_not_overflow(different):
    tf_idf = make_tf_idf(32)._replace(idf=np.ones(4_097, np.float32))
    text = " ".join(f"a{n % different}" for n in range(80_000))
    actual, expected = compute_both_products(
        tf_idf, np.ones((4_097, 1)) * [1, -1], [text], np.ones(1)
    )
    np.testing.assert_allclose(actual, expected, rtol=2**-8)


def test_few_passages_fall_back_to_direct_product(monkeypatch):
    tf_idf, batch_sizes = make_tf_idf(32), []
    monkeypatch.setattr(
        GramProduct, "add", lambda _, rows, weights: batch_sizes.append(len(rows))
    )
    passages = tf_idf.shape.cut(Tokens([generate_prose(n, 400) for n in range(200)]))
    PassageProduct(tf_idf, np.ones((4_097, 4))).add(
        passages, np.ones(len(passages.owners))
    )
    assert sum(batch_sizes) < len(passages.owners) / 20


@pytest.mark.parametrize("words", [2, 5, 32, 70])
@pytest.mark.parametrize("spread", [0, 5])
def test_products_do_not_exceed_upper_bounds(words, spread):
    tf_idf = make_tf_idf(words)
    columns = np.random.default_rng(1).normal(1, spread, (4_097, 3)).astype(np.float32)
    columns /= np.maximum(tf_idf.idf, 1)[:, None]
    passages = tf_idf.shape.cut(Tokens(TEXTS))
    products = project(passages.features, tf_idf.weigh(passages.features), columns)
    assert (
        ProductBounds(tf_idf, columns)(passages) >= products.max(axis=1) - 1e-5
    ).all()


@pytest.mark.parametrize("texts", [[], [""], ["a"]])
@pytest.mark.parametrize("columns", [0, 1])
def test_bounds_without_passages_or_columns(texts, columns):
    tf_idf = make_tf_idf(32)
    passages = tf_idf.shape.cut(Tokens(texts))
    bounds = ProductBounds(tf_idf, np.zeros((4_097, columns), np.float32))(passages)
    assert bounds.tolist() == [0] * len(passages.owners)
