"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    chunk_slices,
    sample_ids,
    clean_text,
    with_computed_columns,
)
from keelsync.llm.common.labels import get_consistent_labels
from keelsync.llm.common.optimize import minimize
from keelsync.llm.common.terms import HashIndex, Tokens, hash_words
from keelsync.session import create_local_dataframe
from tests.comparing import collect_sorted_rows, collect_sorted_values


def test_tokens_are_alphanumeric_runs_with_case_insensitive_hashes():
    tokens = Tokens(["Straße, ΟΔΟΣ—42x 日本", "", "e\u0301"])
    assert tokens.offsets.tolist() == [0, 5, 5, 6]
    assert (
        tokens.hashes == hash_words(["straße", "οδος", "42X", "日", "本", "E\u0301"])
    ).all()
    assert len(set(tokens.hashes)) == 6


@pytest.mark.parametrize("members", [[], ["b", "zz", "a"]])
def test_hash_index_finds_exactly_its_members(members):
    words = ["a", "ab", "b", "a", *map(str, range(100_000))]
    positions, member_indices = HashIndex(hash_words(members)).find(hash_words(words))
    assert list(zip(positions, member_indices, strict=True)) == [
        (position, members.index(word))
        for position, word in enumerate(words)
        if word in members
    ]


def test_chunks_cover_every_row_once_without_splitting_long_texts():
    texts = pa.array(["x" * size for size in (0, 10, 2_000_000, 300_000, 300_000, 5)])
    chunks = [
        ragged.as_bytes(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)
    ]
    assert len(chunks) > 2
    assert [text.decode() for chunk in chunks for text in chunk] == texts.to_pylist()


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    # Intentionally invalid UTF-8: a lone continuation byte.
    df = spark.range(1).select(F.lit(b"a\x80").cast("string").alias("text"))
    upper_df = with_computed_columns(
        df, lambda texts: {"up": pc.utf8_upper(texts)}, "up string", clean_text()
    )
    assert collect_sorted_values(upper_df, "up") == ["A\ufffd"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_rows(sample_ids(spark.range(0, 5_000, 1, n), "id", 100))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100


def test_drops_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, None), (None, 1)]
    labels_df = create_local_dataframe(spark, rows, "doc_id bigint, toxic int")
    assert collect_sorted_rows(get_consistent_labels(labels_df, "toxic")) == [
        (1, True),
        (2, False),
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 1_000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(x):
        return curvature @ (x - optimum) ** 2 / 2, curvature * (x - optimum)

    assert minimize(loss_and_gradient, 3, 100, tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-4
    )
