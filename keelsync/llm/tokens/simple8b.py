"""Vectorized Simple-8b encoding and decoding for lists of 32-bit ids.

Each list is split into blocks of `BLOCK_IDS` ids, and each block starts a new 64-bit word. The top
four bits of a word are its selector, which determines how many values are packed into the other 60,
starting at the least significant bit. An id of `ESCAPE` or more is stored as `ESCAPE`, with its
overflow (`id - ESCAPE`) appended after the block's last id, so a rare large id does not increase
the bit width of its neighbours. Given their word offsets, blocks can be decoded independently or
all together with array operations.
"""

from typing import NamedTuple

import numpy as np

from keelsync.llm.common import ragged

WORD = np.dtype("<u8")
BLOCK_IDS = 256
ESCAPE = (1 << 15) - 1

# Values per word and bits per value, indexed by Simple-8b selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_PAYLOAD_BITS = 60


class PackedLists(NamedTuple):
    """Encoded lists. `block_words` holds each block's word offset, then the total word count."""

    lengths: np.ndarray
    block_words: np.ndarray
    words: np.ndarray


def count_blocks(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // BLOCK_IDS)


def encode(offsets: np.ndarray, ids: np.ndarray) -> PackedLists:
    lengths = np.diff(offsets)
    id_bounds = ragged.lengths_to_offsets(_compute_block_sizes(lengths))
    escaped = np.flatnonzero(ids >= ESCAPE)
    block_ends = id_bounds[np.searchsorted(id_bounds, escaped, side="right")]
    values = np.insert(np.minimum(ids, ESCAPE), block_ends, ids[escaped] - ESCAPE)
    bounds = id_bounds + np.searchsorted(escaped, id_bounds)

    best_selectors = _find_densest_selectors(values, bounds)
    word_starts = _find_word_starts(best_selectors, bounds)
    selectors = best_selectors[word_starts]
    shifted = values.astype(WORD) << _compute_bit_layout(selectors)[0]
    words = np.bitwise_or.reduceat(shifted, word_starts) | (
        selectors.astype(WORD) << _PAYLOAD_BITS
    )
    return PackedLists(lengths, np.searchsorted(word_starts, bounds), words)


def decode(packed: PackedLists) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and ids. Raise ValueError if words and lengths are inconsistent."""
    selectors = (packed.words >> _PAYLOAD_BITS).astype(np.intp)
    shifts, widths = _compute_bit_layout(selectors)
    values = (np.repeat(packed.words, COUNTS[selectors]) >> shifts) & (
        (1 << widths) - 1
    )

    sizes = _compute_block_sizes(packed.lengths)
    bounds = ragged.lengths_to_offsets(COUNTS[selectors]).take(
        packed.block_words, mode="clip"
    )
    if len(sizes) != len(bounds) - 1 or (np.diff(bounds) < sizes).any():
        raise ValueError("the words hold fewer ids than their lengths say")
    overflow_indices = ragged.ranges(bounds[:-1] + sizes, np.diff(bounds) - sizes)
    values = values.astype("<u4")
    ids = np.delete(values, overflow_indices)
    escaped = np.flatnonzero(ids == ESCAPE)
    if len(escaped) != len(overflow_indices):
        raise ValueError("the escapes do not match the values that follow the blocks")
    ids[escaped] += values[overflow_indices]
    return ragged.lengths_to_offsets(packed.lengths), ids


def _compute_block_sizes(lengths: np.ndarray) -> np.ndarray:
    blocks = count_blocks(lengths)
    return np.minimum(
        np.repeat(lengths, blocks) - BLOCK_IDS * ragged.ranges(0, blocks), BLOCK_IDS
    )


def _find_densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max = values.copy()
    for selector in reversed(range(len(COUNTS) - 1)):
        # The window size at most doubles per step, so two previous windows cover the current one.
        shift = COUNTS[selector] - COUNTS[selector + 1]
        window_max[:-shift] = np.maximum(window_max[:-shift], window_max[shift:])
        fits = (window_max < 1 << int(WIDTHS[selector])) & (
            remaining >= COUNTS[selector]
        )
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _find_word_starts(best_selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, greedily packing one word per block per pass."""
    is_word_start = np.zeros(len(best_selectors), bool)
    position, end = bounds[:-1], bounds[1:]
    while len(position):
        is_word_start[position] = True
        position = position + COUNTS[best_selectors[position]]
        active = position < end
        position, end = position[active], end[active]
    return np.flatnonzero(is_word_start)


def _compute_bit_layout(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offset and bit width of each value in words with the given selectors."""
    widths = np.repeat(WIDTHS[selectors], COUNTS[selectors])
    return ragged.ranges(0, COUNTS[selectors]).view(np.uint64) * widths, widths
