"""Per-worker caching of token ids, to avoid re-encoding a word at every occurrence."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from keelsync.llm.common import ragged
from keelsync.llm.common.terms import mix64

TOKEN_ID = np.dtype("<u4")

# An entry fills one 64-byte cache line: a short word with its length, a count, and up to nine ids.
_KEY_BYTES = 24
_COUNT_COLUMN = _KEY_BYTES // TOKEN_ID.itemsize
_FIRST_ID, _ENTRY = _COUNT_COLUMN + 1, 16
_SLOTS = 1 << 20


class WordCache:
    """A fixed-size, direct-mapped cache of the token ids that `encode_fn` returns for each word.

    Each word hashes to one slot and evicts any existing entry. Lookups compare the full word rather
    than its hash. Words that do not fit in an entry are not cached and are re-encoded.
    """

    def __init__(
        self, encode_fn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode = encode_fn

    def encode(
        self, word_offsets: np.ndarray, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets and ids of texts given as offsets into `words`."""
        dict_encoded = words.dictionary_encode()
        starts, counts, ids = self._look_up(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        counts = counts.take(codes)
        positions = ragged.ranges(starts.take(codes), counts)
        return ragged.lengths_to_offsets(counts)[word_offsets], ids.take(positions)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset and token count, and the id buffer they refer to."""
        keys, fits_key = _keys(words)
        low, middle, high = keys.view(np.uint64).T
        slots = (mix64(mix64(mix64(low) + middle) + high) % _SLOTS).astype(np.intp)
        entries = self._table.take(slots, axis=0)
        starts = np.arange(len(words)) * _ENTRY + _FIRST_ID
        counts = entries[:, _COUNT_COLUMN].astype(np.int64)

        misses = np.flatnonzero((entries[:, :_COUNT_COLUMN] != keys).any(axis=1))
        offsets, new_ids = self._encode(ragged.as_bytes(words.take(misses)))
        starts[misses], counts[misses] = entries.size + offsets[:-1], np.diff(offsets)
        ids = np.concatenate([entries.ravel(), new_ids, np.zeros(_ENTRY, TOKEN_ID)])

        cacheable = misses[fits_key[misses] & (counts[misses] <= _ENTRY - _FIRST_ID)]
        values = sliding_window_view(ids, _ENTRY - _FIRST_ID)[starts[cacheable]]
        self._table[slots[cacheable]] = np.column_stack(
            [keys[cacheable], counts[cacheable], values]
        )
        return starts, counts, ids

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros((_SLOTS, _ENTRY), TOKEN_ID)


def resolve_vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width cache keys and a mask of the words that fit in their key.

    A key is the zero-padded word, with its last byte set to the word length plus one.
    """
    offsets, data = ragged.byte_buffers(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES) < lengths[:, None]
    keys[:, -1] = lengths + 1
    return keys.view(TOKEN_ID), lengths < _KEY_BYTES
