"""Latent semantic analysis of passages using a distributed randomised SVD.

Implements the subspace iteration of Halko, Martinsson and Tropp (2011). The passage matrix A stays
on the executors, which compute A'A times a thin basis whose size depends only on the settings.
"""

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelsync.llm.common.frames import Columns, map_batches, map_groups

ROW_SCHEMA = "features array<int>, weights array<float>"

# Computes A'A times a basis, where A holds the rows represented by one partition's batches.
PartialProduct = Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray]

_BAND_ROWS_SCHEMA = "band int, entries binary"
_BANDS = 16
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 4096
_ROWS_IN_CACHE = 16
_ROWS_PER_BLOCK = 8
_RANK_TOLERANCE = 1e-6


class GramProduct:
    """Accumulates A'A times a basis in `total`, where A holds all sparse rows added so far."""

    def __init__(self, basis: np.ndarray):
        self.basis = basis.astype(np.float32)
        self.total = np.zeros(basis.shape, np.float32)

    def add(self, features: np.ndarray, weights: np.ndarray) -> None:
        _accumulate_gram_product(self.total, features, weights, self.basis)


def _stored_rows_gram_product(
    batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    product = GramProduct(basis)
    for batch in batches:
        features, weights = (
            batch[name].flatten().to_numpy() for name in ("features", "weights")
        )
        product.add(features.reshape(len(batch), -1), weights.reshape(len(batch), -1))
    return product.total


def right_singular_vectors(
    matrix: DataFrame,
    num_columns: int,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
    product: PartialProduct = _stored_rows_gram_product,
) -> np.ndarray:
    """Return the top `rank` right singular vectors, or fewer if the matrix has a lower rank.

    `matrix` holds equal-length sparse rows in `ROW_SCHEMA`, or any input from which `product`
    builds them. It is scanned once for a random-sign sketch and once per power iteration. Bases
    and partial sums (one per partition) are transferred at 16 bits per entry.
    """
    shape = (num_columns, rank + _OVERSAMPLING)
    basis = 2 * np.random.default_rng(seed).integers(0, 2, shape, np.int8) - 1
    for _ in range(1 + power_iterations):
        if basis.size:
            basis = _principal_directions(
                _distributed_gram_product(matrix, product, basis), basis.shape[1]
            )
    return np.ascontiguousarray(basis[:, :rank])


def project(features: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense basis."""
    result = np.empty((len(features), 1, basis.shape[1]), np.float32)
    features = features.astype(np.intp, copy=False)
    weights = weights[:, None, :]
    for start in range(0, len(features), _ROWS_IN_CACHE):
        rows = slice(start, start + _ROWS_IN_CACHE)
        np.matmul(weights[rows], basis.take(features[rows], axis=0), out=result[rows])
    return result[:, 0]


def _distributed_gram_product(
    matrix: DataFrame, product: PartialProduct, basis: np.ndarray
) -> list[bytes]:
    """Return A'A times the basis as packed row bands, aggregating per-task sums in a shuffle."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            total = product(chain([first_batch], batches), broadcast_basis.value)
            for band, entries in enumerate(np.array_split(total, _BANDS)):
                yield {"band": [band], "entries": [_pack_bfloat16(entries)]}

    partial_sums = map_batches(matrix, multiply_partition, _BAND_ROWS_SCHEMA)
    sums = dict(
        map_groups(
            partial_sums, "band", _sum_partial_products, _BAND_ROWS_SCHEMA
        ).collect()
    )
    broadcast_basis.destroy()
    bands = enumerate(np.array_split(basis, _BANDS))
    return [
        sums.get(band) or _pack_bfloat16(np.zeros_like(rows)) for band, rows in bands
    ]


def _accumulate_gram_product(
    total: np.ndarray, features: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> None:
    """Add A'A times the basis to `total` in place, where A holds the given sparse rows."""
    features = features.astype(np.intp)
    weights = weights.astype(np.float32)
    # Writing each row back as a single opaque value is faster than 2-D indexing.
    row_dtype = np.dtype((np.void, total[0].nbytes))
    total_rows = total.view(row_dtype)
    for start in range(0, len(features), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        projected = project(features[rows], weights[rows], basis)
        for block_id, (feature_ids, block) in enumerate(
            _transposed_blocks(features[rows], weights[rows])
        ):
            sums = (
                block
                @ projected[
                    block_id * _ROWS_PER_BLOCK : (block_id + 1) * _ROWS_PER_BLOCK
                ]
            )
            sums += total.take(feature_ids, axis=0)
            total_rows.put(feature_ids, sums.view(row_dtype))


def _transposed_blocks(
    features: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the active columns of each block of sparse rows and its dense transpose over them.

    Adjacent passages share most of their words, so a block has far fewer columns than entries.
    """
    num_rows, row_length = features.shape
    block_size = _ROWS_PER_BLOCK * row_length
    position_bits = block_size.bit_length()
    padding = ((0, -num_rows % _ROWS_PER_BLOCK), (0, 0))

    # Pack each entry's position into the low bits so a plain sort can replace a much slower argsort.
    keys = (
        np.pad(features, padding, "edge").reshape(-1, block_size).astype(np.int64)
        << position_bits
    )
    keys |= np.arange(block_size)
    keys.sort(axis=1)
    columns = keys >> position_bits
    positions = keys & ((1 << position_bits) - 1)
    is_first = np.ones(keys.shape, bool)
    np.not_equal(columns[:, 1:], columns[:, :-1], out=is_first[:, 1:])
    active_columns = columns.take(np.flatnonzero(is_first))
    slots = np.cumsum(is_first) - 1

    entries = np.pad(weights, padding).take(
        positions + np.arange(0, keys.size, block_size)[:, None]
    )
    flat_indices = slots * _ROWS_PER_BLOCK + positions.ravel() // row_length
    transposed = np.zeros((len(active_columns), _ROWS_PER_BLOCK), np.float32)
    np.add.at(transposed.ravel(), flat_indices, entries.ravel())
    for block_id, (start, end) in enumerate(
        pairwise([*slots[::block_size].tolist(), len(active_columns)])
    ):
        yield active_columns[start:end], transposed[
            start:end, : num_rows - block_id * _ROWS_PER_BLOCK
        ]


def _sum_partial_products(batches: Iterator[pa.RecordBatch]) -> Columns:
    band, total = None, np.float32(0)
    for batch in batches:
        band = batch["band"][:1]
        for entries in batch["entries"]:
            total = total + _unpack_bfloat16(entries.as_py())
    return {"band": band, "entries": [_pack_bfloat16(total)]}


def _principal_directions(bands: list[bytes], num_columns: int) -> np.ndarray:
    """Compute a tall matrix's left singular vectors from its Gram matrix.

    The vectors are ordered by descending singular value.
    """

    def iter_bands() -> Iterator[np.ndarray]:
        return (_unpack_bfloat16(band).reshape(-1, num_columns) for band in bands)

    gram = sum((rows.T @ rows).astype(np.float64) for rows in iter_bands())
    eigenvalues, rotation = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > _RANK_TOLERANCE * eigenvalues[-1])[::-1]
    rotation = (rotation[:, top_indices] / np.sqrt(eigenvalues[top_indices])).astype(
        np.float32
    )
    return np.concatenate(
        [(rows @ rotation).astype(np.float16) for rows in iter_bands()]
    )


def _pack_bfloat16(values: np.ndarray) -> bytes:
    """Round and serialise to bfloat16, which preserves the dynamic range needed for sums."""
    return (
        ((values.astype(np.float32).view(np.uint32) + 0x8000) >> 16)
        .astype(np.uint16)
        .tobytes()
    )


def _unpack_bfloat16(packed: bytes) -> np.ndarray:
    return (np.frombuffer(packed, np.uint16).astype(np.uint32) << 16).view(np.float32)
