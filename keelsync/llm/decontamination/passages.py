"""Sliding-window passages, represented as TF-IDF vectors over hashed word features."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, iter_chunks, map_batches
from keelsync.llm.common.terms import Tokens

# Hashing has no per-chunk overhead to amortise, so chunks are sized to fit in the CPU cache.
_PACK_CHUNK_BYTES = 1 << 17


class Passages(NamedTuple):
    """The source text index, start word offset and sorted feature row of each passage.

    `windows` holds the same rows with the features in their original word order.
    """

    owners: np.ndarray
    starts: np.ndarray
    features: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class PassageShape:
    """Passage layout: windows of `words` words with 50% overlap, hashed into `features` buckets.

    The index `features` is reserved for padding the single passage of a short text.
    """

    words: int = 32
    features: int = 1 << 15

    def features_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.features >> 32).astype(np.int32)

    def cut(self, tokens: Tokens) -> Passages:
        """Split each text into passages covering every word, with the last aligned to its end."""
        return self._cut(tokens.offsets, self.features_of(tokens.hashes))

    def pack(self, tokens: Tokens) -> pa.BinaryArray:
        """Serialise each text's word features to bytes."""
        features = self.features_of(tokens.hashes)
        return ragged.to_binary(tokens.offsets, features.astype(self._packed_type))

    def cut_packed(self, packed: pa.Array) -> Passages:
        """Split packed texts into the same passages that `cut` returns for the originals."""
        offsets, data = ragged.byte_buffers(packed)
        features = data.view(self._packed_type)
        return self._cut(offsets // features.itemsize, features.astype(np.int32))

    @property
    def _packed_type(self) -> np.dtype:
        return np.min_scalar_type(self.features)

    def _cut(self, offsets: np.ndarray, word_features: np.ndarray) -> Passages:
        lengths = np.diff(offsets)
        stride = self.words // 2
        last_start = np.maximum(lengths - self.words, 0)
        counts = np.where(lengths > 0, -(-last_start // stride) + 1, 0)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = np.minimum(stride * ragged.ranges(0, counts), last_start[text_ids])

        padded = np.pad(word_features, (0, self.words))
        features = sliding_window_view(padded, self.words)[offsets[text_ids] + starts]
        short_rows = np.flatnonzero(lengths[text_ids] < self.words)
        in_bounds = np.arange(self.words) < lengths[text_ids[short_rows], None]
        features[short_rows] = np.where(in_bounds, features[short_rows], self.features)
        return Passages(text_ids, starts, np.sort(features, axis=1), features)


class TfIdf(NamedTuple):
    """A TF-IDF model whose document frequencies are counted over a corpus's `passages`."""

    shape: PassageShape
    idf: np.ndarray
    passages: int

    def weigh(self, features: np.ndarray) -> np.ndarray:
        """Return L2-normalised weights. A feature with count n gets one entry: (1 + ln n) * idf."""
        weights = self.idf.take(features)
        flat = weights.ravel()
        repeats = np.flatnonzero(_is_repeat(features))
        run_starts = np.flatnonzero(np.diff(repeats, prepend=-1) != 1)
        flat[repeats[run_starts] - 1] *= 1 + np.log1p(
            np.diff(run_starts, append=len(repeats))
        )
        flat[repeats] = 0
        return weights / np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]

    def lengths(
        self, features: np.ndarray, repeats: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Return the per-row L2 norms used by `weigh`, given the output of `repeated_words`."""
        weights, (rows, words, counts) = self.idf.take(features), repeats
        correction = (np.square(1 + np.log(counts)) - counts) * np.square(
            self.idf.take(words)
        )
        squared_norms = np.einsum("ij,ij->i", weights, weights)
        return np.sqrt(squared_norms + np.bincount(rows, correction, len(features)))


def repeated_words(features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (row, feature, count) arrays for the features repeated within each sorted row."""
    repeats = np.flatnonzero(_is_repeat(features))
    run_starts = np.flatnonzero(np.diff(repeats, prepend=-1) != 1)
    positions = repeats[run_starts]
    counts = 1 + np.diff(run_starts, append=len(repeats))
    return positions // features.shape[1], features.take(positions), counts


def pack_words(texts: DataFrame, shape: PassageShape) -> DataFrame:
    """Replace `text` with a smaller `words` column that splits into passages without tokenising."""
    passthrough_types = dict(texts.drop("text").dtypes)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_chunks(batches, size=_PACK_CHUNK_BYTES):
            words = shape.pack(Tokens(batch["text"]))
            yield {"words": words} | {name: batch[name] for name in passthrough_types}

    fields = [
        "words binary",
        *(f"{name} {dtype}" for name, dtype in passthrough_types.items()),
    ]
    return map_batches(texts, pack_batches, ", ".join(fields))


def fit_tf_idf(texts: DataFrame, shape: PassageShape, packed: bool = False) -> TfIdf:
    """Fit IDF weights on all passages of `text`, collecting only per-feature totals to the driver.

    If `packed` is true, `texts` must be the output of `pack_words`.
    """
    words = texts if packed else pack_words(texts.select("text"), shape)
    total_index = shape.features + 1

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(total_index + 1, np.int64)
        for batch in iter_chunks(batches, "words"):
            features = shape.cut_packed(batch["words"]).features
            totals += np.bincount(
                features[~_is_repeat(features)], minlength=len(totals)
            )
            totals[total_index] += len(features)
        yield {"feature": np.flatnonzero(totals), "passages": totals[totals > 0]}

    counts = map_batches(
        words.select("words"), count_passages, "feature int, passages bigint"
    )
    table = counts.groupBy("feature").agg(F.sum("passages").alias("passages")).toArrow()
    totals = np.zeros(total_index + 1)
    totals[table["feature"].to_numpy()] = table["passages"].to_numpy()
    idf = np.log1p((totals[total_index] + 1) / (totals[:total_index] + 1)).astype(
        np.float32
    )
    idf[shape.features] = 0
    return TfIdf(shape, idf, int(totals[total_index]))


def _is_repeat(features: np.ndarray) -> np.ndarray:
    repeats = np.zeros(features.shape, bool)
    np.equal(features[:, 1:], features[:, :-1], out=repeats[:, 1:])
    return repeats
