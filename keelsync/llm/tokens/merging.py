"""Vectorized byte-pair encoding (BPE) of text pieces, batched as rows of padded matrices."""

import heapq
from collections.abc import Mapping

import numpy as np

from keelsync.llm.common import ragged
from keelsync.llm.common.terms import mix64
from keelsync.llm.tokens.words import TOKEN_ID

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max
_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)
_EMPTY_SLOT = -1


class PairTable:
    """An open-addressing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._keys = np.full(4 << len(merges).bit_length(), _EMPTY_SLOT, np.int64)
        self._ranks = np.full(len(self._keys), _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = self._next(slots[probing])
        return self._ranks[slots].reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) | right
        return keys, mix64(keys.view(np.uint64)).view(np.int64) & (len(self._keys) - 1)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class BpeMerger:
    """Encodes text pieces using a BPE rank table, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    def encode(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        in_vocab = [piece for piece in pieces if piece in self._ranks]
        encoded = {
            piece: np.array(self._ranks[piece], TOKEN_ID).tobytes()
            for piece in in_vocab
        }
        to_merge = sorted(pieces.difference(in_vocab), key=len)
        lengths = np.fromiter(map(len, to_merge), np.int64)
        start = 0
        for end in np.searchsorted(lengths, _WIDTHS, side="right"):
            if bucket := to_merge[start:end]:
                encoded |= zip(
                    bucket, self._merge_rows(bucket, lengths[start:end]), strict=True
                )
            start = end
        return encoded | {piece: self._merge_long(piece) for piece in to_merge[start:]}

    def _merge_rows(self, pieces: list[bytes], lengths: np.ndarray) -> list[bytes]:
        """Encode a batch of pieces, merging each row's leftmost lowest-rank pair on every pass.

        A padding column on each side gives every token two neighbours. Each pass removes one column
        and drops the rows with no merges left, so the matrix shrinks along both axes.
        """
        tokens = np.full((len(pieces), lengths.max() + 2), _NO_MERGE, np.int32)
        byte_mask = np.arange(lengths.max()) < lengths[:, None]
        tokens[:, 1:-1][byte_mask] = self._byte_tokens[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        output = np.full_like(tokens, _NO_MERGE)
        piece_indices = np.arange(len(pieces))
        while True:
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            active = merged != _NO_MERGE
            output[piece_indices[~active], : tokens.shape[1]] = tokens[~active]
            if not active.any():
                break
            piece_indices = piece_indices[active]
            cols = cols[active]
            merged = merged[active]
            tokens = _delete_per_row(tokens[active], cols)
            ranks = _delete_per_row(ranks[active], cols)
            rows = np.arange(len(cols))
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._pairs.ranks(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._pairs.ranks(merged, tokens[rows, cols + 1])
        token_mask = output != _NO_MERGE
        offsets = ragged.lengths_to_offsets(token_mask.sum(axis=1))
        return ragged.split_bytes(offsets, output[token_mask].astype(TOKEN_ID))

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode a long piece using a heap, with the same merge order as `_merge_rows`.

        This avoids the matrix approach, whose cost is quadratic in the piece length.
        """
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if 0 < middle < len(piece):
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(len(piece)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        ids = [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
        return np.array(ids, TOKEN_ID).tobytes()


def _delete_per_row(matrix: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Remove the entry at column `cols[i]` from each row i."""
    is_before = np.arange(matrix.shape[1] - 1) < cols[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])
