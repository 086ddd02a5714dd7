"""Distributed Bloom filters that track hashes seen at least once and hashes seen at least twice.

Each hash sets a few bits within a single 64-bit word (a blocked Bloom filter). A filter can thus be
stored as a (word, bits) table partitioned by word, so it never has to fit on a single machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, map_batches, map_groups
from keelsync.llm.common.terms import mix64
from keelsync.operators.joins import salted_lookup_join
from keelsync.session import materialize

# One bit per 16-bit lane and at most three hashes per word keep the false positive rate below 0.3%.
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 3
_SHARD_BITS = 16


class DuplicateBloomFilter:
    """Bloom filter of the hashes that occur in two or more rows of `rows.hashes`.

    False positives are possible, but false negatives are not. `rows` is scanned several times, so
    it should be materialized first.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        num_hashes = rows.agg(F.sum(F.size("hashes"))).first()[0] or 0
        num_words = self._words = _next_power_of_two(num_hashes // _HASHES_PER_WORD)

        def build_partial_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in batches:
                word_idx, masks = _locate(
                    ragged.from_arrow(batch["hashes"])[1], num_words
                )
                yield _merge_filter_words(word_idx, masks, np.zeros_like(masks))

        partial_df = map_batches(
            rows.select("hashes"),
            build_partial_filters,
            "word bigint, once bigint, twice bigint",
        )
        sharded_df = partial_df.withColumn("shard", F.shiftright("word", _SHARD_BITS))
        merged_df = map_groups(
            sharded_df, "shard", _merge_shard, "word bigint, twice bigint"
        )
        self._table = materialize(merged_df)
        self._folded_words = min(num_words, _next_power_of_two(self._table.count()))

    @property
    def folded_bytes(self) -> int:
        """Size of `folded()` in bytes. Scales with the duplicate count, not the total hash count."""
        return 8 * self._folded_words

    def folded(self) -> np.ndarray:
        """Collect the filter to the driver as an array for `contains`. Check `folded_bytes` first."""
        folded_word_col = F.col("word").bitwiseAND(self._folded_words - 1).alias("word")
        table = (
            self._table.groupBy(folded_word_col)
            .agg(F.bit_or("twice").alias("twice"))
            .toArrow()
        )
        folded_filter = np.zeros(self._folded_words, np.int64)
        folded_filter[table["word"].to_numpy()] = table["twice"].to_numpy()
        return folded_filter

    def members_by(self, key: str) -> DataFrame:
        """Probe the filter with a join and return the distinct matching `hashes` per `key`."""
        num_words = self._words

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                offsets, hashes = ragged.from_arrow(batch["hashes"])
                word_idx, masks = _locate(hashes, num_words)
                row_keys = batch[key].take(ragged.owners(offsets))
                yield {key: row_keys, "hash": hashes, "word": word_idx, "bits": masks}

        key_type = self._rows.schema[key].dataType.simpleString()
        schema = f"{key} {key_type}, hash bigint, word bigint, bits bigint"
        joined_df = salted_lookup_join(
            map_batches(self._rows, build_probes, schema), self._table, ["word"], key
        )
        matched_df = joined_df.filter(
            F.col("twice").bitwiseAND(F.col("bits")) == F.col("bits")
        )
        return matched_df.groupBy(key).agg(F.collect_set("hash").alias("hashes"))


def contains(folded_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_idx, masks = _locate(hashes, len(folded_filter))
    return folded_filter[word_idx] & masks == masks


def _locate(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    mixed_hashes = mix64(hashes.view(np.uint64)).view(np.int64)
    masks = np.zeros(len(hashes), np.int64)
    for lane in range(_BITS_PER_HASH):
        masks |= 1 << (16 * lane + ((mixed_hashes >> (4 * lane)) & 15))
    return hashes & (num_words - 1), masks


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> Columns:
    """Merge entries with the same word index pairwise, marking bits set in both as seen twice."""
    order = np.argsort(word_idx)
    word_idx, once, twice = word_idx[order], once[order], twice[order]
    parity = 0
    while len(pair_starts := np.flatnonzero(word_idx[:-1] == word_idx[1:])):
        left = pair_starts[pair_starts % 2 == parity]
        twice[left] |= twice[left + 1] | (once[left] & once[left + 1])
        once[left] |= once[left + 1]
        word_idx, once, twice = (
            np.delete(values, left + 1) for values in (word_idx, once, twice)
        )
        parity ^= 1
    return {"word": word_idx, "once": once, "twice": twice}


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Columns:
    word_idx, once, twice = np.zeros((3, 1 << _SHARD_BITS), np.int64)
    for batch in batches:
        batch_filter = _merge_filter_words(
            *(batch[name].to_numpy() for name in ("word", "once", "twice"))
        )
        slots = batch_filter["word"] % len(word_idx)
        word_idx[slots] = batch_filter["word"]
        twice[slots] |= batch_filter["twice"] | (once[slots] & batch_filter["once"])
        once[slots] |= batch_filter["once"]
    can_match = np.bitwise_count(twice.view(np.uint64)) >= _BITS_PER_HASH
    return {"word": word_idx[can_match], "twice": twice[can_match]}


def _next_power_of_two(min_value: int) -> int:
    return 1 << max(min_value - 1, 0).bit_length()
