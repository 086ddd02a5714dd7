"""Tests for benchmark decontamination, using synthetic items injected into synthetic documents."""

from random import Random

import numpy as np
import pytest

from keelsync.llm.common.terms import Tokens
from keelsync.llm.decontamination.latent import (
    ROW_SCHEMA,
    _accumulate_gram_product,
    right_singular_vectors,
)
from keelsync.llm.decontamination.leaks import (
    LeakSearch,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from keelsync.llm.decontamination.matching import (
    ItemIndex,
    Thresholds,
    common_subsequence_weight,
)
from keelsync.llm.decontamination.passages import PassageShape, TfIdf, fit_tf_idf
from keelsync.llm.decontamination.phrases import PhraseIndex
from keelsync.session import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

SMALL_LEAK_SEARCH = LeakSearch(PassageShape(features=4_096), rank=32)


def benchmark(spark, items):
    return create_local_dataframe(
        spark, enumerate(items), "item_id bigint, text string"
    )


def surround_with_prose(text: str, seed: int) -> str:
    return f"{generate_prose(seed, seed % 90)} {text}\n{generate_prose(-seed - 50_000, seed % 70)}"


def perturb_text(text: str, seed: int, fraction: float) -> str:
    """Randomly edit a fraction of the words by substitution, deletion or insertion."""
    rng = Random(seed)
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        new_word = rng.choice(WORDS)
        words[i] = rng.choice([new_word, "", f"{words[i]} {new_word}"])
    return " ".join(words)


def test_distributed_svd_matches_exact_subspace(spark):
    rng = np.random.default_rng(0)
    features = 10 * rng.integers(0, 4, (600, 1)) + rng.integers(0, 10, (600, 8))
    weights = rng.uniform(0.5, 1, (600, 8))
    dense = np.zeros((600, 50))
    np.add.at(dense, (np.arange(600)[:, None], features), weights)
    matrix_df = create_local_dataframe(
        spark, zip(features.tolist(), weights.tolist(), strict=True), ROW_SCHEMA
    )
    basis = right_singular_vectors(
        matrix_df.coalesce(3), 50, rank=4, power_iterations=2
    )
    exact_basis = np.linalg.svd(dense)[2][:4]
    assert np.linalg.svd(exact_basis @ basis)[1] == pytest.approx(np.ones(4), abs=1e-3)


def test_tf_idf_counts_all_passages_and_normalizes_vectors(spark):
    shape = PassageShape(words=4, features=1_000)
    tf_idf = fit_tf_idf(
        documents(spark, [(1, "a b a a c d e"), (2, "a"), (3, "")]), shape
    )
    doc_freqs = np.round((tf_idf.passages + 1) / np.expm1(tf_idf.idf[:-1]) - 1)
    assert (tf_idf.passages, sorted(doc_freqs[doc_freqs > 0])) == (4, [1, 1, 2, 2, 4])
    (vector,) = tf_idf._replace(idf=np.ones(9, np.float32)).weigh(
        np.array([[3, 3, 3, 5]])
    )
    assert vector == pytest.approx(
        np.array([1 + np.log(3), 0, 0, 1]) / np.hypot(1 + np.log(3), 1)
    )


def test_common_subsequence_weight_matches_reference_dp():
    rng = np.random.default_rng(0)
    for _ in range(50):
        item_tokens = rng.integers(0, 5, 8)
        doc_tokens = rng.integers(0, 5, 12)
        weights, dp = rng.random(8), np.zeros((9, 13))
        for i, j in np.ndindex(8, 12):
            match_score = dp[i, j] + weights[i] * (item_tokens[i] == doc_tokens[j])
            dp[i + 1, j + 1] = max(match_score, dp[i, j + 1], dp[i + 1, j])
        assert common_subsequence_weight(
            item_tokens, weights, doc_tokens
        ) == pytest.approx(dp[-1, -1])


def test_finds_copies_and_paraphrases_when_item_count_far_exceeds_rank(spark):
    items = [generate_prose(10_000 + n, 12 + n % 90) for n in range(1_500)]
    rows = [
        (n, surround_with_prose(perturb_text(items[n], n, 0.2 * (n % 2)), n))
        for n in range(200)
    ]
    rows += [(n, generate_prose(n, 300)) for n in range(200, 700)]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    leaks = collect_sorted_rows(leaks_df, "doc_id", "item_id")
    assert (
        {(n, n) for n in range(0, 200, 2)} <= set(leaks) <= {(n, n) for n in range(200)}
    )
    assert len(leaks) >= 195


def test_latent_search_has_high_recall_against_brute_force(spark):
    items = [generate_prose(10_000 + n, 15 + n) for n in range(60)]
    docs_df = documents(
        spark,
        [
            (n, surround_with_prose(perturb_text(items[n], n, 0.4), n))
            for n in range(60)
        ],
    )
    brute_force = LeakSearch(thresholds=Thresholds(min_cosine=-np.inf), rank=1)
    actual, expected = (
        set(
            collect_sorted_rows(
                find_leaks(docs_df, benchmark(spark, items), search),
                "doc_id",
                "item_id",
            )
        )
        for search in (LeakSearch(), brute_force)
    )
    assert len(expected) > 40 and len(actual & expected) >= 0.9 * len(expected)


def test_flags_loose_paraphrase_only_when_answer_is_nearby(spark):
    words = WORDS[-40:]
    paraphrase = " ".join(
        word if i % 8 < 4 else WORDS[i] for i, word in enumerate(words)
    )
    item_rows = [(7, " ".join(words), "forty two")]
    benchmark_df = create_local_dataframe(
        spark, item_rows, "item_id bigint, text string, answer string"
    )
    docs_df = documents(
        spark,
        [(1, f"{paraphrase}? Forty-two!"), (2, f"{paraphrase}? No."), (3, "forty two")],
    )
    docs_df = docs_df.union(
        documents(spark, [(n, generate_prose(n)) for n in range(4, 200)])
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark_df, SMALL_LEAK_SEARCH), "doc_id", "answer_found"
    ) == [(1, True)]


def test_flags_long_quotation_but_not_short_quotation(spark):
    item = generate_prose(10_000, 200)
    quote_rows = [
        (size, surround_with_prose(" ".join(item.split()[70 : 70 + size]), size))
        for size in (9, 20)
    ]
    docs_df = documents(
        spark, quote_rows + [(n, generate_prose(n)) for n in range(100, 300)]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark(spark, [item]), SMALL_LEAK_SEARCH), "doc_id"
    ) == [(20,)]


def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    items = [generate_prose(10_000 + n, 30) for n in range(3)]
    contaminated_rows = [
        (1, generate_prose(1, 100_000) + items[0].upper()),
        (2, items[1].replace(" ", ",\n") + " " + items[2]),
        *[(None, "ba " * 50 + items[0] + " ba" * 50)] * 2,
    ]
    clean_rows = [
        (1, generate_prose(2)),
        (None, generate_prose(3)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = with_clashing_columns(documents(spark, contaminated_rows + clean_rows))
    benchmark_df = benchmark(spark, [*items, None, "", "one"])

    multi_block_search = LeakSearch(SMALL_LEAK_SEARCH.shape, rank=32, block_bytes=300)
    flagged_rows = flag_leaks(
        docs_df, benchmark_df.union(benchmark_df), multi_block_search
    ).collect()
    assert sorted(row.n_items for row in flagged_rows) == [0] * len(clean_rows) + [
        1,
        1,
        1,
        2,
    ]
    retained_rows = drop_leaks(docs_df, benchmark_df, SMALL_LEAK_SEARCH).collect()
    assert sorted((row[:2] for row in retained_rows), key=repr) == sorted(
        clean_rows, key=repr
    )
    assert preserves_clashing_columns(flagged_rows + retained_rows)


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, [(1, generate_prose(1))]),
        benchmark(spark, []),
        SMALL_LEAK_SEARCH,
    ).isEmpty()


def test_flags_short_item_when_text_and_answer_are_rare_enough(spark):
    rare_phrase = "qa1 qa2 qa3 qa4 qa5 qa6"
    question = "qb1 qb2 qb3 qb4"
    answer = "qc1 qc2 qc3"
    multiple_choice = "qd1 qd2 qd3 qd4"
    common_phrase = " ".join(WORDS[:3])
    items = [
        (rare_phrase, None),
        (question, answer),
        (question, None),
        (multiple_choice, "qd2 qd3 qd4"),
    ]
    items += [
        (common_phrase, WORDS[3]),
        ("qe1", "qf1 qf2 qf3 qf4 qf5 qf6"),
        ("", rare_phrase),
    ]
    schema = "item_id bigint, text string, answer string"
    benchmark_df = create_local_dataframe(
        spark, [(n, *item) for n, item in enumerate(items)], schema
    )

    texts = [
        surround_with_prose(rare_phrase.upper(), 80),
        surround_with_prose(f"{question}? {answer}!", 81),
        f"{answer} {question}",
    ]
    texts += [
        " ".join(items[5]),
        surround_with_prose(question, 82),
        multiple_choice,
        f"{common_phrase} {WORDS[3]}",
    ]
    texts += [generate_prose(n, 600) for n in range(200)]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, LeakSearch(rank=32)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 5),
    ]


def test_phrase_index_finds_all_occurrences_within_text_boundaries():
    index = PhraseIndex({7: Tokens(["a b"]).hashes, 8: Tokens(["b"]).hashes})
    matches = index.find(Tokens(["A b, a b a", "b", ""]))
    assert sorted(matches) == [(0, 7, 0), (0, 7, 2), (0, 8, 1), (0, 8, 3), (1, 8, 0)]
    assert not list(index.find(Tokens([""])))


def find_words_outside_latent_space(spark, monkeypatch, operator) -> list[str]:
    """Run `operator` and return the words that its fitted latent basis does not span.

    The corpus has 120,000 passages across 24 texts, each repeating a different word.
    """
    shape = PassageShape(words=4, features=4_096)
    words = WORDS[:24]
    bases = []

    def item_index_spy(texts, answers, tf_idf, basis, thresholds):
        bases.append(basis)
        return ItemIndex(texts, answers, tf_idf, basis, thresholds)

    monkeypatch.setattr("keelsync.llm.decontamination.leaks.ItemIndex", item_index_spy)
    docs_df = documents(spark, enumerate(f"{word} " * 10_002 for word in words))
    operator(
        docs_df, benchmark(spark, [" ".join(WORDS[-8:])]), LeakSearch(shape, rank=32)
    )
    vectors = bases[0][shape.features_of(Tokens(words).hashes)].astype(np.float64)
    return [
        word
        for word, squared_norm in zip(words, (vectors**2).sum(axis=1), strict=True)
        if squared_norm < 0.99
    ]


def test_flag_leaks_fits_latent_space_on_full_corpus(spark, monkeypatch):
    assert find_words_outside_latent_space(spark, monkeypatch, flag_leaks) == []


def test_drop_leaks_fits_latent_space_on_full_corpus(spark, monkeypatch):
    assert find_words_outside_latent_space(spark, monkeypatch, drop_leaks) == []


def test_scans_corpus_once_for_fit_and_once_for_search(spark):
    item = generate_prose(10_000, 30)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(
        spark,
        [
            (0, surround_with_prose(item, 5)),
            *((n, generate_prose(n)) for n in range(1, 50)),
        ],
    )
    leaks_df = find_leaks(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark(spark, [item]),
        SMALL_LEAK_SEARCH,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 0)]
    assert rows_read.value == 2 * 50


@pytest.mark.parametrize("features", [255, 256, 1 << 15, 1 << 16, 1 << 24])
def test_packed_and_unpacked_tokens_produce_same_passages(features):
    shape = PassageShape(features=features)
    texts = [
        generate_prose(1, 33),
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_prose(2, 500),
    ]
    packed = shape.pack(Tokens(texts))
    for text_slice in (slice(None), slice(5, None), slice(1, 3), slice(0, 0)):
        np.testing.assert_equal(
            shape.cut_packed(packed[text_slice]), shape.cut(Tokens(texts[text_slice]))
        )


@pytest.mark.parametrize("size", [(0, 4), (1, 1), (8, 32), (13, 5), (4_099, 32)])
def test_blockwise_gram_product_matches_dense_product(size):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 300, size)
    weights = rng.integers(-2, 3, size)
    basis = rng.integers(-2, 3, (300, 6)).astype(np.float32)
    dense = np.zeros((size[0], 300))
    np.add.at(dense, (np.arange(size[0])[:, None], features), weights)
    total = np.ones_like(basis)
    _accumulate_gram_product(total, features, weights, basis)
    np.testing.assert_array_equal(total, 1 + dense.T @ (dense @ basis))


def test_candidates_are_independent_of_index_size():
    basis = np.random.default_rng(0).normal(size=(4_097, 16)).astype(np.float16)
    tf_idf = TfIdf(SMALL_LEAK_SEARCH.shape, np.ones(len(basis), np.float32), 100)
    items = [generate_prose(10_000 + n, 32) for n in range(100)]
    tokens = Tokens([surround_with_prose(items[n], n) for n in range(5)])
    small_result, large_result = (
        ItemIndex(items[:size], [""] * size, tf_idf, basis, Thresholds()).candidates(
            tokens
        )
        for size in (5, 100)
    )
    assert {(n, n) for n in range(5)} <= {key[:2] for key in small_result}
    assert small_result == pytest.approx(
        {key: large_result[key] for key in large_result if key[1] < 5}, abs=1e-5
    )


def test_pruning_skips_most_cosines_without_losing_candidates(monkeypatch):
    shape = PassageShape(features=1_024)
    tf_idf = TfIdf(shape, np.ones(1_025, np.float32), 100)
    words = [f"w{n}" for n in np.random.default_rng(0).integers(0, 10**6, 32_000)]
    items = [
        " ".join(words[start : start + 32]) for start in range(5, len(words), 1_601)
    ]
    tokens = Tokens(
        [" ".join(words[start : start + 800]) for start in range(0, len(words), 800)]
    )
    index, brute_force = (
        ItemIndex(
            items,
            [""] * len(items),
            tf_idf,
            np.eye(1_025),
            Thresholds(min_cosine=threshold),
        )
        for threshold in (0.25, -np.inf)
    )
    expected = {
        key: cosine
        for key, cosine in brute_force.candidates(tokens).items()
        if cosine >= 0.25
    }

    original_cosines, batch_sizes = index._cosines, []
    monkeypatch.setattr(
        index,
        "_cosines",
        lambda rows: batch_sizes.append(len(rows)) or original_cosines(rows),
    )
    assert index.candidates(tokens) == expected and len(expected) >= len(items)
    assert sum(batch_sizes) < len(shape.cut(tokens).owners) / 10
