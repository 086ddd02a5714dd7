"""Hamming distance self-join of 64-bit fingerprints using deletion-variant signatures.

When split into `distance // 2 + 1` segments, two fingerprints within `distance` bits have a segment
that differs in at most one bit. That segment matches either exactly or with one wildcard bit, so an
equi-join on these variants finds every matching pair.

With billions of fingerprints, thousands of dissimilar ones collide on a segment. Each segment is
then combined with each of `distance + 1` chunks of the other bits, one of which must also match.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.functions.arithmetic import ceil_div
from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, map_batches
from keelsync.llm.dedup.components import EDGE_SCHEMA, contract_edges
from keelsync.operators.joins import adaptive_lookup_join
from keelsync.session import materialize

BLOCK_SIZE = 512
MAX_RANDOM_COLLISIONS = 4_096

_TILE_KEY = ["segment", "wildcard", "variant", "left_block", "right_block"]
_MAX_PAIRS_CHECKED_IN_JOIN = 64


class _Segment(NamedTuple):
    """A mask of the bits to compare, and the subset of them that can be the wildcard."""

    mask: int
    wildcards: np.ndarray


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    block_size: int = BLOCK_SIZE,
    max_chance_meetings: float = MAX_RANDOM_COLLISIONS,
) -> DataFrame:
    """Return edges with the same connectivity as all `fingerprint` pairs within `distance` bits.

    Fingerprints with the same segment value are grouped into blocks of about `block_size`. Each
    block pair (tile) has its own join key, so a skewed value is spread over many tasks, and each
    task reduces its verified pairs to a spanning forest. Segments are widened when more than
    `max_chance_meetings` fingerprints are expected to collide on a value. Neither setting affects
    the resulting components.
    """
    if not 0 <= distance < 64:
        raise ValueError(f"the distance must be from 0 to 63 bits, not {distance}")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    segments = _plan_segments(distance, distinct.count(), max_chance_meetings)
    values = F.array(
        *(F.col("fingerprint").bitwiseAND(_long(mask)) for mask, _ in segments)
    )
    members = distinct.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    hot_keys = materialize(
        members.groupBy("segment", "value")
        .agg(ceil_div(F.count("*"), block_size).cast("int").alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block = F.pmod(F.hash("fingerprint"), F.col("blocks")).alias("block")
    blocks = (
        _with_block_count(members, hot_keys, "fingerprint")
        .groupBy("segment", "value", block)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    left, right = (
        _explode_variants(blocks, hot_keys, segments, side)
        for side in ("left", "right")
    )

    def is_near_duplicate(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)).between(1, distance)

    # Most tiles are random collisions of single fingerprints and can be filtered out in the JVM.
    is_large = F.size("left") * F.size("right") > _MAX_PAIRS_CHECKED_IN_JOIN
    has_match = F.exists(
        "left", lambda a: F.exists("right", lambda b: is_near_duplicate(a, b))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast.
    tiles = left.hint("merge").join(right, _TILE_KEY).filter(is_large | has_match)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return contract_edges(
            pairs for batch in batches for pairs in _near_pairs(batch, distance)
        )

    return map_batches(tiles.select("left", "right"), verify_tiles, EDGE_SCHEMA)


def _plan_segments(
    distance: int, num_fingerprints: int, max_chance_meetings: float
) -> list[_Segment]:
    all_bits = np.int64(1) << np.arange(64)
    segment_bits = np.array_split(all_bits, distance // 2 + 1)
    if num_fingerprints <= max_chance_meetings * 2 ** len(segment_bits[-1]):
        return [_Segment(bits.sum(), bits) for bits in segment_bits]
    return [
        _Segment(bits.sum() | chunk.sum(), bits)
        for bits in segment_bits
        for chunk in np.array_split(np.setdiff1d(all_bits, bits), distance + 1)
    ]


def _explode_variants(
    blocks: DataFrame, hot_keys: DataFrame, segments: list[_Segment], side: str
) -> DataFrame:
    """Explode each block into one row per signature and matching block on the other join side.

    The left side uses its 0 bits as wildcards and the right side its 1 bits, so a pair of values
    joins only once. Both sides also emit a variant without a wildcard to match identical values.
    """
    wildcards = F.array(*(F.array(*map(_long, [0, *bits])) for _, bits in segments))
    value = F.col("value")
    wildcard = F.col("wildcard")
    other_side, expected_bit = (
        ("right", F.lit(0)) if side == "left" else ("left", wildcard)
    )
    variants = (
        blocks.withColumn("wildcard", F.explode(F.get(wildcards, "segment")))
        .filter(value.bitwiseAND(wildcard) == expected_bit)
        .withColumns(
            {"variant": value.bitwiseOR(wildcard), "value": value.bitwiseXOR(wildcard)}
        )
    )
    return (
        _with_block_count(variants, hot_keys, "block")
        .withColumn(
            f"{other_side}_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumnsRenamed({"block": f"{side}_block", "members": side})
        .filter((wildcard != 0) | (F.col("left_block") <= F.col("right_block")))
        .select(*_TILE_KEY, side)
    )


def _with_block_count(df: DataFrame, hot_keys: DataFrame, salt_col: str) -> DataFrame:
    return adaptive_lookup_join(df, hot_keys, ["segment", "value"], salt_col).fillna(
        {"blocks": 1}
    )


def _near_pairs(
    tiles: pa.RecordBatch, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for left, right in zip(
        _iter_blocks(tiles["left"]), _iter_blocks(tiles["right"]), strict=True
    ):
        hamming_distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        rows, columns = np.nonzero(hamming_distances <= distance)
        yield left[rows], right[columns]


def _iter_blocks(blocks: pa.ListArray) -> Iterator[np.ndarray]:
    offsets, values = ragged.from_arrow(blocks)
    return (values[start:end] for start, end in pairwise(offsets))


def _long(number: int) -> Column:
    return F.lit(int(number)).cast("bigint")
