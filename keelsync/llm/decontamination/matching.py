"""Candidate retrieval and verification for matching texts against one block of benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from keelsync.llm.common.terms import Tokens
from keelsync.llm.decontamination.halves import ProductBounds
from keelsync.llm.decontamination.latent import project
from keelsync.llm.decontamination.passages import Passages, TfIdf
from keelsync.llm.decontamination.phrases import PhraseIndex

_MAX_SCORES_PER_BATCH = 1 << 22
_MAX_PASSAGES_PER_BATCH = 1 << 13
_MAX_GAINS_PER_BATCH = 1 << 15
_MIN_SUFFIX_WORDS = 4
_PROBE_GROUPS = 64
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying a match as a benchmark leak.

    A passage is a candidate for an item if their cosine similarity reaches `min_cosine`. The
    *overlap* is the IDF-weighted fraction of the item in its longest common subsequence with the
    context around that passage. A candidate is a leak if its overlap reaches `copy_overlap`, if it
    reaches `paraphrase_overlap` and the answer's overlap reaches `answer_overlap`, or if the
    context contains `quote_words` consecutive words of the item, regardless of overlap.

    Short or common phrases cause false positives in a large corpus, so the total IDF of the
    matched words must reach `min_evidence` unless the whole item appears verbatim. An item shorter
    than `min_words` words must meet both conditions: it must appear verbatim, and reach
    `min_evidence` either alone or together with a provided answer found nearby.
    """

    min_cosine: float = 0.25
    copy_overlap: float = 0.6
    paraphrase_overlap: float = 0.4
    answer_overlap: float = 0.7
    quote_words: int = 13
    min_evidence: float = 36.0
    min_words: int = 7


class Leak(NamedTuple):
    text: int
    item: int
    cosine: float
    overlap: float
    answer_found: bool


class ItemIndex:
    """Latent vector index of benchmark items. Missing answers default to the item's last fifth."""

    def __init__(
        self,
        texts: list[str],
        answers: list[str],
        tf_idf: TfIdf,
        basis: np.ndarray,
        thresholds: Thresholds,
    ):
        self._tf_idf = tf_idf
        self._basis = basis
        self._thresholds = thresholds
        tokens = Tokens(texts)
        self._words = _words_by_text(tokens)
        self._given_answers = _words_by_text(Tokens(answers))
        self._answers = [
            answer if len(answer) else words[-max(_MIN_SUFFIX_WORDS, len(words) // 5) :]
            for words, answer in zip(self._words, self._given_answers, strict=True)
        ]
        passages = tf_idf.shape.cut(tokens)
        lengths = np.diff(tokens.offsets)[passages.owners]
        is_eligible = lengths >= thresholds.min_words
        self._items = passages.owners[is_eligible]
        self._starts = passages.starts[is_eligible]

        # Rank truncation shrinks every vector's norm, and a short item fills only part of a passage.
        # Correcting for both makes the latent dot product estimate the cosine (1 for an exact copy).
        vectors = self._embed(passages.features[is_eligible], basis)
        squared_norms = np.maximum((vectors**2).sum(axis=1), np.finfo(np.float32).eps)
        length_scale = np.sqrt(np.minimum(lengths[is_eligible] / tf_idf.shape.words, 1))
        self._probes = (vectors / (squared_norms * length_scale)[:, None]).T.astype(
            np.float32
        )
        self._cosine_bounds = ProductBounds(tf_idf, self._most_by_group())

        # A few words barely affect a passage's vector, so the shortest items use exact matching.
        self._short_items = PhraseIndex(
            {
                item: words
                for item, words in enumerate(self._words)
                if 0 < len(words) < thresholds.min_words
                and self._evidence(item, 1.0) >= thresholds.min_evidence
            }
        )

    def leaks(self, tokens: Tokens) -> list[Leak]:
        """Return the best verified match for each (text, item) pair."""
        words, best = _words_by_text(tokens), {}
        for (text, item, start), cosine in self.candidates(tokens).items():
            if best.get((text, item), ()) >= (1.0, True, cosine):
                continue
            length = len(self._words[item])
            margin = self._tf_idf.shape.words + length // 2
            end_offset = length + len(self._answers[item]) + margin
            context = words[text][max(start - margin, 0) : max(start + end_offset, 0)]
            if result := self._verify(item, context):
                best[text, item] = max((*result, cosine), best.get((text, item), ()))
        for text, item, start in self._short_items.find(tokens):
            if result := self._verify_short(item, words[text], start):
                best[text, item] = max((*result, 1.0), best.get((text, item), ()))
        return [
            Leak(text, item, cosine, overlap, answer_found)
            for (text, item), (overlap, answer_found, cosine) in best.items()
        ]

    def candidates(self, tokens: Tokens) -> dict[tuple[int, int, int], float]:
        """Return candidate cosine similarities, keyed by (text, item, approximate start offset)."""
        stride, scores = self._tf_idf.shape.words // 2, {}
        passages = self._tf_idf.shape.cut(tokens)
        for rows, probes, cosines in self._similar(passages):
            starts = (
                (passages.starts[rows] - self._starts[probes] + stride // 2)
                // stride
                * stride
            )
            keys = np.stack(
                [passages.owners[rows], self._items[probes], starts], axis=1
            )
            for key, cosine in zip(
                map(tuple, keys.tolist()), cosines.tolist(), strict=True
            ):
                scores[key] = max(min(cosine, 1.0), scores.get(key, 0.0))
        return scores

    def _similar(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield similar passages. A cheap upper bound prunes most, with no false negatives."""
        cutoff = self._thresholds.min_cosine - _ROUNDING_TOLERANCE
        candidate_rows = np.flatnonzero(self._cosine_bounds(passages) >= cutoff)
        features = passages.features[candidate_rows]
        step = min(
            _MAX_PASSAGES_PER_BATCH,
            _MAX_SCORES_PER_BATCH // max(len(self._items), 1) + 1,
        )
        for start in range(0, len(features), step):
            cosines = self._cosines(features[start : start + step])
            matches = np.flatnonzero(cosines >= self._thresholds.min_cosine)
            rows, probes = np.divmod(matches, max(len(self._items), 1))
            yield candidate_rows[start + rows], probes, cosines[rows, probes]

    def _cosines(self, features: np.ndarray) -> np.ndarray:
        """Compute passages @ basis @ probes using the cheaper multiplication order."""
        rank, num_probes = self._probes.shape
        if num_probes < 2 * rank:
            return self._embed(features, self._basis_times_probes)
        return self._embed(features, self._fast_basis) @ self._probes

    def _embed(self, features: np.ndarray, basis: np.ndarray) -> np.ndarray:
        return project(features, self._tf_idf.weigh(features), basis)

    def _most_by_group(self) -> np.ndarray:
        """Return each word's maximum contribution to a cosine within each probe group."""
        num_probes = self._probes.shape[1]
        starts = np.arange(0, num_probes, num_probes // _PROBE_GROUPS + 1)
        chunks = np.array_split(
            self._basis, len(self._basis) * num_probes // _MAX_SCORES_PER_BATCH + 1
        )
        products = (chunk.astype(np.float32) @ self._probes for chunk in chunks)
        return np.concatenate(
            [np.maximum.reduceat(part, starts, axis=1) for part in products]
        )

    @cached_property
    def _fast_basis(self) -> np.ndarray:
        return self._basis.astype(np.float32)

    @cached_property
    def _basis_times_probes(self) -> np.ndarray:
        return self._basis.astype(np.float32) @ self._probes

    def _verify(self, item: int, context: np.ndarray) -> tuple[float, bool] | None:
        thresholds = self._thresholds
        words = self._words[item]
        is_quoted = has_common_ngram(
            words, context, min(thresholds.quote_words, len(words))
        )
        min_overlap = 0.0 if is_quoted else thresholds.paraphrase_overlap
        overlap = self._overlap(words, context, min_overlap)
        has_evidence = overlap * self._weights(words).sum() >= thresholds.min_evidence
        if overlap < min_overlap or not (
            has_evidence or has_common_ngram(words, context, len(words))
        ):
            return None
        answer_overlap = self._overlap(
            self._answers[item], context, thresholds.answer_overlap
        )
        answer_found = answer_overlap >= thresholds.answer_overlap
        is_leak = is_quoted or answer_found or overlap >= thresholds.copy_overlap
        return (overlap, answer_found) if is_leak else None

    def _verify_short(
        self, item: int, text: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Verify an exact match of a short item, excluding its span from the answer search."""
        thresholds = self._thresholds
        answer = self._given_answers[item]
        end = start + len(self._words[item])
        margin = self._tf_idf.shape.words + len(answer)
        context = np.concatenate(
            [text[max(start - margin, 0) : start], text[end : end + margin]]
        )
        overlap = (
            self._overlap(answer, context, thresholds.answer_overlap)
            if len(answer)
            else 1.0
        )
        answer_found = overlap >= thresholds.answer_overlap
        is_leak = (
            self._evidence(item, overlap * answer_found) >= thresholds.min_evidence
        )
        return (1.0, answer_found) if is_leak else None

    def _evidence(self, item: int, answer_overlap: float) -> float:
        """Return the item's total IDF plus `answer_overlap` times that of its provided answer."""
        answer_idf = self._weights(self._given_answers[item]).sum()
        return self._weights(self._words[item]).sum() + answer_overlap * answer_idf

    def _overlap(
        self, query: np.ndarray, context: np.ndarray, min_overlap: float
    ) -> float:
        """Return the weighted LCS fraction of `query`, or 0 if it cannot reach `min_overlap`."""
        if query.tobytes() in context.tobytes():
            return 1.0
        weights = self._weights(query)
        weights /= weights.sum()
        present = np.fromiter(
            map(set(context.tolist()).__contains__, query.tolist()), bool
        )
        if weights[present].sum() < min_overlap:
            return 0.0
        return round(
            common_subsequence_weight(query[present], weights[present], context), 6
        )

    def _weights(self, words: np.ndarray) -> np.ndarray:
        return self._tf_idf.idf[self._tf_idf.shape.features_of(words)].astype(
            np.float64
        )


def common_subsequence_weight(
    query: np.ndarray, weights: np.ndarray, context: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of `query` and `context`."""
    scores = np.zeros(len(context) + 1)
    diagonal, current = scores[:-1], scores[1:]
    step = _MAX_GAINS_PER_BATCH // len(scores) + 1
    for start in range(0, len(query), step):
        batch = slice(start, start + step)
        for gains in weights[batch, None] * (query[batch, None] == context):
            np.maximum.accumulate(np.maximum(diagonal + gains, current), out=current)
    return float(scores[-1])


def has_common_ngram(query: np.ndarray, context: np.ndarray, length: int) -> bool:
    """Return whether `query` and `context` share an n-gram of `length` words."""
    context_words = set(context.tolist())
    context_bytes = context.tobytes()
    run_length = 0
    for end, word in enumerate(query.tolist(), start=1):
        run_length = run_length + 1 if word in context_words else 0
        if (
            run_length >= length
            and query[end - length : end].tobytes() in context_bytes
        ):
            return True
    return False


def _words_by_text(tokens: Tokens) -> list[np.ndarray]:
    return np.split(tokens.hashes, tokens.offsets[1:])[:-1]
