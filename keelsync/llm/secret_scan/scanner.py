"""Scan full texts for secrets using regex patterns and a trained tagger."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common.frames import (
    Columns,
    map_batches,
    clean_text,
    with_computed_columns,
)
from keelsync.llm.common.terms import DIGIT, Tokens
from keelsync.llm.secret_scan.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    LinearChainCrf,
    fit_chain_crf,
)
from keelsync.llm.secret_scan.examples import SPANS_TYPE
from keelsync.llm.secret_scan.features import (
    FEATURE_COUNT,
    FEATURES_PER_TOKEN,
    iter_feature_columns,
    tokenize,
)
from keelsync.llm.secret_scan.patterns import Span, find_pattern_spans

TAGGED = "tagged"
MAX_TRAINING_WINDOWS = 4_000

_WINDOW_TOKENS = 24
_LEFT_CONTEXT_TOKENS = 5


def fit_secret_tagger(
    examples: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS
) -> LinearChainCrf:
    """Train a CRF tagger on rows of `text` and secret `spans`, each with `start` and `end`.

    Executors extract token windows around secrets, around numbers and from plain text. At most
    `max_windows` are collected to the driver for training.
    """
    cleaned = examples.select(clean_text(), "spans")
    windows = map_batches(
        cleaned, _extract_training_windows, "features binary, tags binary"
    )
    sample = (
        windows.orderBy(F.xxhash64("features", "tags"))
        .limit(max_windows)
        .toArrow()
        .to_pydict()
    )
    features = np.frombuffer(b"".join(sample["features"]), np.int32)
    tags = np.frombuffer(b"".join(sample["tags"]), np.int8).reshape(-1, _WINDOW_TOKENS)
    return fit_chain_crf(
        features.reshape(-1, _WINDOW_TOKENS, FEATURES_PER_TOKEN), tags, FEATURE_COUNT
    )


def find_secrets(
    documents: DataFrame, tagger: LinearChainCrf, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column of (`kind`, `start`, `end`) spans, ordered by start and then kind.

    Every match of `patterns.PATTERNS` is reported under its kind. Additional spans from the tagger
    have kind `TAGGED`. Offsets are in code points, with an exclusive end. Null or empty texts have
    no spans. Each row, including duplicates, is scanned in full and independently, with no shuffle.
    An assignment's span covers only the value, or starts at the key name with `whole_matches`.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        matches = find_pattern_spans(texts, whole_matches)
        spans_by_text = zip(
            matches, predict_spans(tokenize(texts), tagger), strict=True
        )
        return {
            "secrets": [
                _merge_spans(matched, tagged) for matched, tagged in spans_by_text
            ]
        }

    return with_computed_columns(
        documents, scan_batch, f"secrets {SPANS_TYPE}", clean_text()
    )


def predict_spans(tokens: Tokens, tagger: LinearChainCrf) -> list[list[Span]]:
    tags = tagger.decode(tagger.emissions(iter_feature_columns(tokens)), tokens.offsets)
    spans: list[list[Span]] = [[] for _ in tokens.offsets[1:]]
    token_indices = np.flatnonzero(tags != OUTSIDE)
    text_indices = tokens.owner_of(token_indices)
    bounds = (
        np.stack([tokens.starts[token_indices], tokens.ends[token_indices]])
        - tokens.text_starts[text_indices]
    )
    for token_idx, text_idx, start, end in zip(
        token_indices, text_indices, *bounds.tolist(), strict=True
    ):
        if (
            tags[token_idx] == INSIDE
            and token_idx > tokens.offsets[text_idx]
            and tags[token_idx - 1] != OUTSIDE
        ):
            start = spans[text_idx].pop().start
        spans[text_idx].append(Span(TAGGED, start, end))
    return spans


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    """Return all regex matches, plus the tagged spans not contained in a match."""
    merged, max_end = [], 0
    for span in sorted(matched + tagged, key=lambda span: span.start):
        if span.kind != TAGGED or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    return merged


def _extract_training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for example in (row for batch in batches for row in batch.to_pylist()):
        tokens = tokenize([example["text"]])
        tags = np.pad(
            _spans_to_tags(tokens, example["spans"] or []), (0, _WINDOW_TOKENS)
        )
        features = np.stack(list(iter_feature_columns(tokens)), axis=1).astype(np.int32)
        features = np.pad(features, ((0, _WINDOW_TOKENS), (0, 0)))
        windows = [
            slice(start, start + _WINDOW_TOKENS)
            for start in _select_window_starts(tokens, tags)
        ]
        yield {
            "features": [features[window].tobytes() for window in windows],
            "tags": [tags[window].tobytes() for window in windows],
        }


def _spans_to_tags(tokens: Tokens, spans: list[dict]) -> np.ndarray:
    tags = np.full(len(tokens), OUTSIDE, np.int8)
    for span in spans:
        first_token = np.searchsorted(tokens.ends, span["start"], side="right")
        span_tags = tags[first_token : np.searchsorted(tokens.starts, span["end"])]
        span_tags[:1] = np.maximum(span_tags[:1], BEGIN)
        span_tags[1:] = INSIDE
    return tags


def _select_window_starts(tokens: Tokens, tags: np.ndarray) -> Iterator[int]:
    digit_tokens = np.searchsorted(
        tokens.ends, np.flatnonzero(tokens.kinds & DIGIT), side="right"
    )
    previous_end = 0
    for anchor in sorted(
        {*np.flatnonzero(tags == BEGIN), *digit_tokens, len(tokens) // 2}
    ):
        start = max(anchor - _LEFT_CONTEXT_TOKENS, 0)
        if (
            anchor >= previous_end
            and tags[start] != INSIDE
            and tags[start + _WINDOW_TOKENS - 1] == OUTSIDE
        ):
            previous_end = start + _WINDOW_TOKENS
            yield start
