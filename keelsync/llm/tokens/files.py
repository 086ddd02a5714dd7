"""Token files: the token ids of a corpus in `doc_id` order, compressed with Simple-8b.

The output directory contains `shards` and `index`. Shards are contiguous document ranges, stored
as Parquet so that Spark commits them safely on any file system. They have one row per document:

    doc_id          document id
    shard, offset   shard number, and the document's token offset within that shard
    n_tokens        token count, including the end-of-document token
    words           token ids packed into little-endian Simple-8b words
    block_offsets   word offset of each of the document's blocks

The index has one row per shard with the shard's global token offset. It is written last, so a
directory without an index is incomplete.
"""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    Columns,
    iter_chunks,
    map_batches,
    clean_text,
    with_computed_columns,
)
from keelsync.llm.tokens import simple8b
from keelsync.llm.tokens.words import TOKEN_ID, WordCache
from keelsync.operators.joins import adaptive_lookup_join

_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, words binary, "
    "block_offsets array<int>"
)
_INDEX_SCHEMA = "shard int, shard_start bigint"

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_SEPARATOR = b" \x01 "
_WORDS_PER_GROUP = 50


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Encode each text with a `tokenizers` file, append `eos_id`, and write to a new directory.

    No special tokens are added, and special token strings in the input are treated as plain text.
    Set `by_word` if the tokenizer splits on whitespace, drops it, and separates punctuation from
    the preceding letter. Words are then encoded once and cached, which is several times faster.

    Null or empty texts encode to just `eos_id`. Every row is written, including duplicates. Null
    `doc_id` values sort first, and ties are broken by a hash of the text. Other columns are ignored.
    """
    spark = documents.sparkSession
    encoder_bc = spark.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_bytes(), by_word)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in iter_chunks(batches):
            offsets, ids = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId()),
                "offset": tokens_written + offsets[:-1],
                **_packed_to_columns(simple8b.encode(offsets, ids)),
            }
            tokens_written += len(ids)

    texts = documents.select("doc_id", clean_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_batches(ordered, encode_partition, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="zstd"
    )

    shard_sizes = (
        _read_shards(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's global token offset. `token_ids` is a binary column of little-endian
    uint32 values. An empty corpus returns no rows.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    joined = adaptive_lookup_join(_read_shards(spark, path), index, ["shard"], "offset")
    packed_columns = map(F.col, ["words", "block_offsets", "n_tokens"])
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    decoded = with_computed_columns(
        joined, _unpack, "token_ids binary", *packed_columns
    )
    return decoded.select("doc_id", start, "n_tokens", "token_ids")


class _Encoder:
    """A tokenizer that is serialized as its definition and built lazily, once per worker."""

    def __init__(self, definition: bytes, by_word: bool):
        self._definition = definition
        self._words = WordCache(self._encode_words) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            return self._encode_each(ragged.as_bytes(texts))
        words = pc.ascii_split_whitespace(_separate_punctuation(texts))
        return self._words.encode(words.offsets.to_numpy(), words.flatten())

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited groups to amortize the high per-input overhead."""
        group_starts = range(0, len(words), _WORDS_PER_GROUP)
        groups = (
            _SEPARATOR.join(words[i : i + _WORDS_PER_GROUP]) + _SEPARATOR
            for i in group_starts
        )
        offsets, ids = self._encode_each([_SEPARATOR, *groups])
        separator_positions = np.flatnonzero(ids == ids[:1])
        if offsets[1] != 1 or len(separator_positions) != len(words) + 1:
            # Fall back if the separator is not a single token or also appears within a word.
            return self._encode_each(words)
        return separator_positions - np.arange(len(separator_positions)), np.delete(
            ids, separator_positions
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = list(map(bytes.decode, texts))
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
        return ragged.lengths_to_offsets(list(map(len, ids))), flat_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and following punctuation to reduce distinct words."""
    offsets, data = ragged.byte_buffers(texts)
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION.take(data))
    split_positions = punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]
    spaced = np.insert(data, split_positions, ord(" "))
    return ragged.to_binary(
        offsets + np.searchsorted(split_positions, offsets), spaced
    ).view(pa.string())


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _packed_to_columns(packed: simple8b.PackedLists) -> Columns:
    block_counts = simple8b.count_blocks(packed.lengths)
    doc_block_offsets = ragged.lengths_to_offsets(block_counts)
    doc_word_offsets = packed.block_words[doc_block_offsets]
    block_offsets = packed.block_words[:-1] - np.repeat(
        doc_word_offsets[:-1], block_counts
    )
    return {
        "n_tokens": packed.lengths,
        "words": ragged.to_binary(doc_word_offsets, packed.words),
        "block_offsets": ragged.to_arrow(doc_block_offsets, block_offsets),
    }


def _unpack(words: pa.Array, block_offsets: pa.Array, n_tokens: pa.Array) -> Columns:
    doc_word_offsets, flat_words = ragged.from_binary(words.to_pylist(), simple8b.WORD)
    doc_block_offsets, relative_offsets = ragged.from_arrow(block_offsets)
    block_words = np.append(
        doc_word_offsets[ragged.owners(doc_block_offsets)] + relative_offsets,
        len(flat_words),
    )
    packed = simple8b.PackedLists(n_tokens.to_numpy(), block_words, flat_words)
    return {"token_ids": ragged.to_binary(*simple8b.decode(packed))}
