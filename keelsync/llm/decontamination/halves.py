"""Compute A'A times a basis for passages, with far less memory traffic than a row-wise product.

Adjacent passages overlap by half, so each shared half is summed only once. Sums use fixed-point
arithmetic on narrow column tiles to stay in the CPU cache. The quantisation error is comparable to
that of the 16-bit format in which each task emits its product.
"""

from collections.abc import Iterable

import numpy as np

from keelsync.llm.common import ragged
from keelsync.llm.decontamination.latent import GramProduct
from keelsync.llm.decontamination.passages import Passages, TfIdf, repeated_words

_HALVES_PER_SUM = 16
_TILE_WIDTH = 16
_MIN_PASSAGES = 2048


class PassageProduct:
    """Accumulates A'A times a basis, where the rows of A are scaled TF-IDF passage vectors."""

    def __init__(self, tf_idf: TfIdf, basis: np.ndarray):
        self._tf_idf = tf_idf
        self._plain = GramProduct(basis)
        self._units, self._tiles = [], []
        dtype, self._steps = _fixed_point(tf_idf.shape.words)
        for start in range(0, basis.shape[1], _TILE_WIDTH):
            columns = (
                self._plain.basis[:, start : start + _TILE_WIDTH] * tf_idf.idf[:, None]
            )
            unit = _unit(np.abs(columns).max(axis=0), self._steps)
            self._units.append(unit)
            self._tiles.append(np.rint(columns / unit).astype(dtype))
        self._totals = [np.zeros(tile.shape, np.float32) for tile in self._tiles]

    def add(self, passages: Passages, scales: np.ndarray) -> None:
        """Accumulate passages. Those with outlier weights quantise poorly, so they use floats."""
        features = passages.features
        is_inlier = np.zeros(len(scales), bool)
        if len(features) >= _MIN_PASSAGES:
            repeats = repeated_words(features)
            weights = (scales / self._tf_idf.lengths(features, repeats)) ** 2
            median = np.median(weights)
            is_inlier = (weights >= median / 8) & (weights <= median * 2)
            self._add_by_halves(
                passages, repeats, weights * is_inlier, 2 * float(median)
            )
        fallback_features = features[~is_inlier]
        self._plain.add(
            fallback_features,
            self._tf_idf.weigh(fallback_features) * scales[~is_inlier, None],
        )

    def finish(self) -> np.ndarray:
        """Return the accumulated product. Call this after all passages have been added."""
        total = self._plain.total
        for tile_index, (sums, unit) in enumerate(
            zip(self._totals, self._units, strict=True)
        ):
            start = tile_index * _TILE_WIDTH
            total[:, start : start + _TILE_WIDTH] += (
                sums * unit * self._tf_idf.idf[:, None]
            )
        return total

    def _add_by_halves(
        self,
        passages: Passages,
        repeats: tuple[np.ndarray, ...],
        weights: np.ndarray,
        max_weight: float,
    ) -> None:
        halves, first_half_ids = _split_halves(
            passages.windows, self._tf_idf.shape.features
        )
        num_halves = halves.shape[1]
        relative_weights = np.zeros((num_halves - 1, _TILE_WIDTH), np.float32)
        relative_weights[first_half_ids] = (weights / max_weight)[:, None]

        # Summing two halves gives the raw term frequency n instead of the sublinear 1 + ln n.
        # Compute one correction per distinct (word, n) pair.
        rows, words, counts = repeats
        correction_keys, correction_ids = np.unique(
            words.astype(np.int64) << 32 | counts, return_inverse=True
        )
        rows, (words, counts) = first_half_ids[rows], np.divmod(
            correction_keys, 1 << 32
        )
        tf_deltas = np.tile(
            (1 + np.log(counts) - counts).astype(np.float32)[:, None], _TILE_WIDTH
        )
        corrected_words, word_indices = np.unique(words, return_inverse=True)

        corrections_by_passage = _RowSums(rows, correction_ids, num_halves - 1)
        passages_by_correction = _RowSums(correction_ids, rows, len(words))
        corrections_by_word = _RowSums(
            word_indices, np.arange(len(words)), len(corrected_words)
        )
        halves_by_word = _RowSums(halves, np.arange(num_halves), len(self._tf_idf.idf))

        for tile, total in zip(self._tiles, self._totals, strict=True):
            tile_weights = relative_weights[:, : tile.shape[1]]
            tile_deltas = tf_deltas[:, : tile.shape[1]]
            half_sums = _add_rows(tile, halves, num_halves)
            projected = half_sums[:-1] + half_sums[1:]
            corrections = np.rint(tile.take(words, axis=0) * tile_deltas).astype(
                tile.dtype
            )
            projected += corrections_by_passage(corrections, tile.dtype)

            unit = max(int(projected.max()), -int(projected.min()), 1) / self._steps
            scaled = projected * tile_weights
            scaled *= 1 / unit
            projected[:] = np.rint(scaled, out=scaled)
            half_sums[:-1], half_sums[-1] = projected, 0
            half_sums[1:] += projected

            sums = halves_by_word(half_sums)
            sums[corrected_words] += corrections_by_word(
                passages_by_correction(projected) * tile_deltas
            )
            sums *= unit * max_weight
            total += sums


class ProductBounds:
    """Computes an upper bound on each passage vector's dot product with any of the given columns."""

    def __init__(self, tf_idf: TfIdf, columns: np.ndarray):
        columns = np.maximum(columns, 0) * tf_idf.idf[:, None]
        dtype, steps = _fixed_point(tf_idf.shape.words)
        self._tf_idf = tf_idf
        self._unit = _unit(columns.max(initial=0), steps)
        self._table = np.minimum(np.ceil(columns / self._unit), steps).astype(dtype)

    def __call__(self, passages: Passages) -> np.ndarray:
        """Return the bounds, rounding entries up and using raw term frequency n, not 1 + ln n."""
        halves, first_half_ids = _split_halves(
            passages.windows, self._tf_idf.shape.features
        )
        half_sums = _add_rows(self._table, halves, halves.shape[1])
        max_products = (half_sums[:-1] + half_sums[1:]).max(axis=1, initial=0)[
            first_half_ids
        ]
        norms = self._tf_idf.lengths(
            passages.features, repeated_words(passages.features)
        )
        return max_products * self._unit / norms


class _RowSums:
    """Sums the given `rows` of any table by `groups`, which holds group ids in [0, `count`)."""

    def __init__(self, groups: np.ndarray, rows: np.ndarray, count: int):
        group_sizes = np.bincount(groups.ravel(), minlength=count)
        row_bits = int(rows.max(initial=0)).bit_length()
        key_type = np.min_scalar_type(max(count, 1) << row_bits)
        keys = np.sort(
            groups.astype(key_type) << row_bits | rows.astype(key_type), axis=None
        )
        rows = (keys & ((1 << row_bits) - 1)).astype(np.intp)

        # Split large groups into fixed-size chunks and a remainder to avoid overflowing the dtype.
        starts, (chunk_counts, remainders) = ragged.lengths_to_offsets(group_sizes)[
            :-1
        ], np.divmod(group_sizes, _HALVES_PER_SUM)
        order = np.argsort(-remainders.astype(np.int8), kind="stable")
        self._places = np.empty_like(order)
        self._places[order] = np.arange(count)
        layer_sizes, offsets = (
            count - np.cumsum(np.bincount(remainders))[:-1],
            starts[order],
        )
        self._rests = [
            rows[layer:].take(offsets[:size]) for layer, size in enumerate(layer_sizes)
        ]

        offsets = np.repeat(
            starts + remainders, chunk_counts
        ) + _HALVES_PER_SUM * ragged.ranges(0, chunk_counts)
        self._pieces = rows.take(offsets + np.arange(_HALVES_PER_SUM)[:, None])
        self._long = np.flatnonzero(chunk_counts)
        if len(self._long):
            chunk_groups = np.repeat(
                np.arange(len(self._long)), chunk_counts[self._long]
            )
            self._of_pieces = _RowSums(
                chunk_groups, np.arange(len(chunk_groups)), len(self._long)
            )

    def __call__(self, table: np.ndarray, dtype: np.dtype = np.float32) -> np.ndarray:
        remainder_sums = _add_rows(table, self._rests, len(self._places))
        sums = remainder_sums.take(self._places, axis=0).astype(dtype, copy=False)
        if len(self._long):
            chunk_sums = _add_rows(table, self._pieces, self._pieces.shape[1]).astype(
                dtype, copy=False
            )
            sums[self._long] += self._of_pieces(chunk_sums, dtype)
        return sums


def _split_halves(windows: np.ndarray, pad_value: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column of words per half, and each passage's first-half index.

    A passage's second half is the next column.
    """
    if windows.shape[1] % 2:
        windows = np.pad(windows, ((0, 0), (0, 1)), constant_values=pad_value)
    half_length = windows.shape[1] // 2
    keep_mask = np.ones((len(windows), 2), bool)
    keep_mask[:-1, 1] = (windows[:-1, half_length:] != windows[1:, :half_length]).any(
        axis=1
    )
    halves = windows.reshape(-1, half_length).compress(keep_mask.ravel(), axis=0)
    return np.ascontiguousarray(halves.T, np.intp), np.cumsum(keep_mask)[::2] - 1


def _add_rows(
    table: np.ndarray, layers: Iterable[np.ndarray], num_sums: int
) -> np.ndarray:
    """Gather and sum table rows. A layer of k row indices adds one row to each of the first k sums."""
    sums = np.zeros((num_sums, table.shape[1]), table.dtype)
    buffer = np.empty_like(sums)
    for rows in layers:
        sums[: len(rows)] += table.take(
            rows, axis=0, out=buffer[: len(rows)], mode="wrap"
        )
    return sums


def _unit(max_value: np.ndarray, steps: int) -> np.ndarray:
    return np.maximum(max_value / steps, np.finfo(np.float32).tiny)


def _fixed_point(num_words: int) -> tuple[type, int]:
    """Return the accumulator dtype and the maximum quantised magnitude that avoids overflow."""
    if num_words <= 2 * _HALVES_PER_SUM:
        return np.int16, np.iinfo(np.int16).max // (2 * _HALVES_PER_SUM)
    return np.int32, (1 << 24) // num_words
