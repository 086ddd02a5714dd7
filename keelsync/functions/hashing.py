"""Hashes and checksums for comparing wide values without shuffling the full text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the full text, or null for null input."""
    return F.unhex(F.sha2(text, 256))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a `text_digest` over multiple columns, treating null as distinct from any string."""
    return text_digest(
        F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    )


def set_checksum(columns: Sequence[str]) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit checksum."""
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    hash_inputs = [expr for name in columns for expr in (F.col(name), F.isnull(name))]
    return F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *hash_inputs)) for seed in (1, 2))
    )


def is_sampled(key: Column | str, fraction: float, seed: str) -> Column:
    """Return whether a key is in a deterministic hash sample that is consistent across tables."""
    if fraction >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(seed), key) < int((fraction - 0.5) * 2**64)
