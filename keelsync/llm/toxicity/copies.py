"""Sample weights that give each group of near-duplicate texts a total weight of about one."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, with_computed_columns
from keelsync.llm.common.terms import HashIndex, Tokens, mix64

_SHINGLE_SIZE = 4
_MINHASH_BINS = 32
_EMPTY_BIN = np.iinfo(np.int64).max


class NearDuplicates(NamedTuple):
    """MinHash values shared by multiple sampled texts, and the document frequency of each."""

    marks: HashIndex
    holders: np.ndarray

    def with_weights(self, texts: DataFrame) -> DataFrame:
        """Replace `marks` with `weight`, the inverse of their median frequency in the sample.

        Frequencies are counted per `target` class, since a few differing words can change a label.
        """

        def compute_weights(signatures: pa.Array, classes: pa.Array) -> Columns:
            offsets, minhashes = ragged.from_arrow(signatures)
            text_indices = ragged.owners(offsets)
            frequencies = np.ones(len(minhashes))
            positions, hash_indices = self.marks.find(
                minhashes ^ classes.to_numpy()[text_indices]
            )
            frequencies[positions] = self.holders[hash_indices]
            frequencies = frequencies[np.lexsort((frequencies, text_indices))]
            weights = np.ones(len(signatures))
            has_words = np.diff(offsets) > 0
            median_indices = (offsets[:-1] + offsets[1:] - 1) // 2
            weights[has_words] = 1 / frequencies[median_indices[has_words]]
            return {"weight": weights}

        return with_computed_columns(
            texts, compute_weights, "weight double", F.col("marks"), _label_class()
        ).drop("marks")


def with_minhash(texts: DataFrame) -> DataFrame:
    """Add `marks`, a one-permutation MinHash signature of the word shingles in each `text`."""
    return with_computed_columns(
        texts, _compute_minhash, "marks array<bigint>", F.col("text")
    )


def find_near_duplicates(sample: DataFrame) -> NearDuplicates:
    """Count shared MinHash values in a bounded sample of `marks` and `target` (a label or null)."""
    minhashes = sample.select(F.explode("marks").alias("mark"), "target")
    counts = minhashes.groupBy(
        F.col("mark").bitwiseXOR(_label_class()).alias("mark")
    ).count()
    shared = counts.filter(F.col("count") > 1).toArrow()
    return NearDuplicates(
        HashIndex(shared["mark"].to_numpy()), shared["count"].to_numpy()
    )


def _label_class() -> Column:
    """Encode `target` as 0 for clean, 1 for toxic and 2 for unlabelled."""
    return F.coalesce(F.round("target").cast("bigint"), F.lit(2))


def _compute_minhash(texts: pa.Array) -> Columns:
    """Return the minimum shingle hash per bin. A text below the shingle size is one shingle."""
    tokens = Tokens(texts)
    text_indices = ragged.owners(tokens.offsets)
    positions = np.arange(len(tokens))
    remaining = tokens.offsets[text_indices + 1] - positions
    word_hashes = np.pad(tokens.hashes, (0, _SHINGLE_SIZE))
    shingles = np.zeros(len(tokens), np.uint64)
    for step in range(_SHINGLE_SIZE):
        shingles = mix64(
            shingles + word_hashes[step : step + len(shingles)] * (remaining > step)
        )
    is_valid = (remaining >= _SHINGLE_SIZE) | (
        positions == tokens.offsets[text_indices]
    )
    shingles = shingles[is_valid].view(np.int64)

    minhashes = np.full((len(texts), _MINHASH_BINS), _EMPTY_BIN)
    np.minimum.at(
        minhashes.ravel(),
        text_indices[is_valid] * _MINHASH_BINS + (shingles & (_MINHASH_BINS - 1)),
        shingles,
    )
    non_empty = minhashes != _EMPTY_BIN
    return {
        "marks": ragged.to_arrow(
            ragged.lengths_to_offsets(non_empty.sum(axis=1)), minhashes[non_empty]
        )
    }
