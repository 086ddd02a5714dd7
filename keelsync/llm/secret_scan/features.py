"""Token features for the secret tagger: token shape, neighbouring tokens and file type."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from keelsync.llm.common import ragged
from keelsync.llm.common.terms import (
    DIGIT,
    IDEOGRAPH,
    IN_WORD,
    NON_ASCII,
    NON_HEX,
    SYMBOL,
    HashIndex,
    Tokens,
    hash_words,
)

# Words with dedicated weights: keywords that signal a secret, common key prefixes, and keywords
# that signal a harmless identifier.
CUE_WORDS = """
    password passwd pwd pass passphrase secret token key apikey credential credentials auth
    authorization bearer basic private access session cookie signature is
    ghp gho glpat sk pk rk xoxb xoxp hf npm live
    commit id uuid version build order ticket invoice file http https www com org
""".split()

# Bucket upper bounds for token length, character class transitions, and symbol and code ratios.
_LENGTH_BUCKETS = (1, 3, 5, 7, 11, 15, 19, 31)
_TRANSITION_BUCKETS = (0, 1, 2, 4, 7, 12)
_SYMBOL_RATIO_BUCKETS = (0.25, 0.5)
_CODE_RATIO_BUCKETS = (0.02, 0.15)

_NUM_CLASSES = 128 + 32
_NUM_RANDOMNESS_BUCKETS = (len(_LENGTH_BUCKETS) + 1) * (len(_TRANSITION_BUCKETS) + 1)
_NUM_GAP_TYPES = 3
_NUM_FILE_TYPES = 2 * (len(_SYMBOL_RATIO_BUCKETS) + 1) * (len(_CODE_RATIO_BUCKETS) + 1)

# Feature templates: token property -> (cardinality, relative positions at which it is looked up).
_TEMPLATES = {
    "shape": (_NUM_CLASSES * _NUM_RANDOMNESS_BUCKETS, (0,)),
    "class_and_gap": (_NUM_CLASSES * _NUM_GAP_TYPES, (-2, -1, 0, 1, 2)),
    "mix": (_NUM_RANDOMNESS_BUCKETS, (-2, 0, 2)),
    "place_in_run": (_NUM_RANDOMNESS_BUCKETS * 4, (0,)),
    "cue": (len(CUE_WORDS) + 1, (-4, -3, -2, -1, 0, 1)),
    "cue_before_run": ((len(CUE_WORDS) + 1) * 2, (0,)),
    "file": (_NUM_FILE_TYPES * 2, (0,)),
}

# Feature 0 pads training windows. Each template also reserves a value for a missing neighbour.
FEATURE_COUNT = 1 + sum(
    (size + 1) * len(shifts) for size, shifts in _TEMPLATES.values()
)
FEATURES_PER_TOKEN = sum(len(shifts) for _, shifts in _TEMPLATES.values())


def tokenize(texts: pa.Array | list[str]) -> Tokens:
    """Split texts into alphanumeric tokens, plus one token for every other visible character."""
    return Tokens(texts, singles=IDEOGRAPH | SYMBOL)


def iter_feature_columns(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield per-token feature ids for each template and shift, never crossing text boundaries."""
    properties = _compute_token_properties(tokens)
    lengths = np.diff(tokens.offsets)
    base_id = 1
    for name, (size, shifts) in _TEMPLATES.items():
        for shift in shifts:
            column = np.roll(properties[name], -shift)
            pad_lengths = np.minimum(lengths, abs(shift))
            pad_starts = (
                tokens.offsets[:-1] if shift < 0 else tokens.offsets[1:] - pad_lengths
            )
            column[ragged.ranges(pad_starts, pad_lengths)] = size
            yield column + base_id
            base_id += size + 1


def _compute_token_properties(tokens: Tokens) -> dict[str, np.ndarray]:
    classes, randomness = _compute_token_shapes(tokens)
    gap = _classify_gaps(tokens)
    cue = np.zeros(len(tokens), np.intp)
    cue_positions, cue_ids = _build_cue_index().find(tokens.hashes)
    cue[cue_positions] = cue_ids + 1

    # A run is a sequence of tokens with no whitespace between them. Most secrets are a single run.
    run_offsets = np.append(np.flatnonzero(gap), len(tokens))
    run_ids = ragged.owners(run_offsets)
    has_digit = (classes >= 128) & (classes & DIGIT != 0)
    run_randomness = np.maximum.reduceat(randomness * has_digit, run_offsets[:-1])[
        run_ids
    ]
    is_run_end = np.roll(gap, -1) > 0
    return {
        "shape": classes * _NUM_RANDOMNESS_BUCKETS + randomness,
        "class_and_gap": classes * _NUM_GAP_TYPES + gap,
        "mix": randomness,
        "place_in_run": run_randomness * 4 + (gap > 0) * 2 + is_run_end,
        "cue": cue,
        "cue_before_run": _find_preceding_cue(
            run_offsets[:-1], cue_positions, cue_ids, tokens
        )[run_ids]
        * 2
        + (run_randomness > 0),
        "file": _classify_file_types(tokens, classes, has_digit, cue) * 2 + has_digit,
    }


def _compute_token_shapes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class (its symbol or character classes) and randomness bucket."""
    word_flags = tokens.kinds & IN_WORD
    kinds = np.bitwise_or.reduceat(
        tokens.kinds * (word_flags > 0), tokens.starts
    ).astype(np.intp)
    word_class = (
        128
        + (kinds & IN_WORD)
        + 8 * (kinds & NON_ASCII > 0)
        + 16 * (kinds & NON_HEX > 0)
    )
    classes = np.where(
        kinds > 0, word_class, np.minimum(tokens.points[tokens.starts], 127)
    )

    transitions = np.flatnonzero(
        (word_flags[1:] != word_flags[:-1]) & (word_flags[1:] * word_flags[:-1] > 0)
    )
    token_indices = np.searchsorted(tokens.starts, transitions, side="right") - 1
    transition_bucket = _bucketize(
        np.bincount(token_indices, minlength=len(tokens)), _TRANSITION_BUCKETS
    )
    length_bucket = _bucketize(tokens.ends - tokens.starts, _LENGTH_BUCKETS)
    return classes, transition_bucket * (len(_LENGTH_BUCKETS) + 1) + length_bucket


def _classify_gaps(tokens: Tokens) -> np.ndarray:
    """Classify what precedes each token: 0 for another token, 1 for a space, 2 for a line start."""
    is_adjacent = np.roll(tokens.ends, 1) == tokens.starts
    return np.where(is_adjacent, 0, 1 + (tokens.points[tokens.starts - 1] == ord("\n")))


def _find_preceding_cue(
    starts: np.ndarray, cue_positions: np.ndarray, cue_ids: np.ndarray, tokens: Tokens
) -> np.ndarray:
    """Find the nearest cue word up to three tokens before each of `starts`, in the same text."""
    preceding_cue = np.zeros(len(tokens), np.intp)
    text_ends = tokens.offsets[tokens.owner_of(cue_positions) + 1]
    for distance in (3, 2, 1):
        in_bounds = cue_positions + distance < text_ends
        preceding_cue[cue_positions[in_bounds] + distance] = cue_ids[in_bounds] + 1
    return preceding_cue[starts]


def _classify_file_types(
    tokens: Tokens, classes: np.ndarray, has_digit: np.ndarray, cue: np.ndarray
) -> np.ndarray:
    """Return each token's file type (prose, source code or data dump, with or without cue words)."""
    lengths = np.diff(tokens.offsets)
    symbol_ratio, code_ratio, cue_ratio = (
        ragged.segment_sums(flags, tokens.offsets) / np.maximum(lengths, 1)
        for flags in (classes < 128, has_digit, cue > 0)
    )
    base_types = np.searchsorted(_SYMBOL_RATIO_BUCKETS, symbol_ratio) * (
        len(_CODE_RATIO_BUCKETS) + 1
    )
    return np.repeat(
        (base_types + np.searchsorted(_CODE_RATIO_BUCKETS, code_ratio)) * 2
        + (cue_ratio > 0),
        lengths,
    )


def _bucketize(values: np.ndarray, upper_bounds: tuple[int, ...]) -> np.ndarray:
    return np.searchsorted(upper_bounds, range(upper_bounds[-1] + 2)).take(
        values, mode="clip"
    )


@cache
def _build_cue_index() -> HashIndex:
    return HashIndex(hash_words(CUE_WORDS))
