"""Exact matching of short phrases across a batch of texts."""

from collections.abc import Iterator, Mapping

import numpy as np

from keelsync.llm.common.terms import HashIndex, Tokens, mix64


class PhraseIndex:
    """An exact-match index built from phrase IDs and their non-empty arrays of word hashes."""

    def __init__(self, phrases: Mapping[int, np.ndarray]):
        ids_by_hash: dict[int, list[int]] = {}
        for phrase_id, words in phrases.items():
            *_, phrase_hash = _ngram_hashes(words, len(words))
            ids_by_hash.setdefault(phrase_hash.item(), []).append(phrase_id)
        self._index = HashIndex(np.array(list(ids_by_hash), np.uint64))
        self._numbers = list(ids_by_hash.values())
        self._longest = max(map(len, phrases.values()), default=0)

    def find(self, tokens: Tokens) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, phrase ID, start word offset) for each match."""
        for n, hashes in enumerate(
            _ngram_hashes(tokens.hashes, self._longest), start=1
        ):
            positions, phrases = self._index.find(hashes)
            texts = tokens.owner_of(positions)
            matches = np.stack(
                [texts, phrases, positions - tokens.offsets[texts]], axis=1
            )
            for text, phrase, start in matches[
                positions + n <= tokens.offsets[texts + 1]
            ].tolist():
                yield from (
                    (text, phrase_id, start) for phrase_id in self._numbers[phrase]
                )


def _ngram_hashes(words: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n from 1 to `max_length`."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for offset in range(max_length):
        hashes = mix64(hashes[:-1] + words[offset:])
        yield hashes
