"""Byte-level BPE encoding and decoding from a rank file, with tiktoken-compatible ids."""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, clean_text, with_computed_columns
from keelsync.llm.tokens.merging import BpeMerger
from keelsync.llm.tokens.words import TOKEN_ID, WordCache

# Pre-tokenization regex. BPE merges are applied to each piece separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Leading bytes of the UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))


class ByteBpe:
    """A byte-level BPE tokenizer. Each token is a byte string whose rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._merger = BpeMerger(ranks)
        self._words = WordCache(self._encode_each)
        rank_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [
            rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 2)
        ]
        self._token_starts, self._token_bytes = ragged.from_binary(
            tokens, np.dtype(np.uint8)
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return per-text offsets and a flat array of token ids."""
        text_starts, data = ragged.from_binary(texts, np.dtype(np.uint8))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            # With the default pattern, a space before a visible character always starts a piece.
            is_word_start[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE.take(
                data[1:]
            )
        is_word_start[text_starts] = True
        word_offsets = np.flatnonzero(is_word_start)
        return self._words.encode(
            np.searchsorted(word_offsets, text_starts),
            ragged.to_binary(word_offsets, data),
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Raises ValueError for an out-of-vocabulary id."""
        lengths = np.diff(self._token_starts).take(ids, mode="clip")
        if not lengths.all():
            raise ValueError(f"the vocabulary has no token {ids[lengths.argmin()]}")
        data = self._token_bytes.take(
            ragged.ranges(self._token_starts.take(ids), lengths)
        )
        return ragged.to_binary(ragged.lengths_to_offsets(lengths)[offsets], data)

    def _encode_each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces_by_word = [
            list(map(str.encode, self._pattern.findall(word.decode())))
            for word in words
        ]
        ids_by_piece = self._merger.encode(set(chain.from_iterable(pieces_by_word)))
        return ragged.from_binary(
            [b"".join(map(ids_by_piece.get, pieces)) for pieces in pieces_by_word],
            TOKEN_ID,
        )


def encode_texts(
    documents: DataFrame, tokenizer: ByteBpe, decode: bool = False
) -> DataFrame:
    """Add the columns `n_tokens` and `token_ids` (binary, little-endian uint32 values).

    With `decode`, also add `decoded` (see `decode_ids`) in the same pass. There are no special tokens.
    Each row is encoded in full and independently, with no shuffle. Null or empty texts have no ids.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        offsets, ids = tokenizer_bc.value.encode(ragged.as_bytes(texts))
        encoded = {
            "n_tokens": np.diff(offsets),
            "token_ids": ragged.to_binary(offsets, ids),
        }
        return (
            encoded | {"decoded": tokenizer_bc.value.decode(offsets, ids)}
            if decode
            else encoded
        )

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded binary" if decode else ""
    )
    return with_computed_columns(documents, encode_batch, schema, clean_text())


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a new `decoded` column. Null values decode to empty bytes.

    The result is binary because a token sequence may start or end inside a multi-byte character.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(token_ids: pa.Array) -> Columns:
        offsets, ids = ragged.from_binary(ragged.as_bytes(token_ids), TOKEN_ID)
        return {"decoded": tokenizer_bc.value.decode(offsets, ids)}

    return with_computed_columns(
        df, decode_batch, "decoded binary", F.coalesce("token_ids", F.lit(b""))
    )
