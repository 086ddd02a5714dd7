"""Exact line-level deduplication across documents.

Most lines are unique, so Bloom filters over line hashes discard them map-side. Only candidate
duplicates are shuffled and compared by their text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    Columns,
    iter_chunks,
    map_batches,
    row_key,
    unique_column_name,
    clean_text,
)
from keelsync.llm.dedup.bloom import DuplicateBloomFilter, contains
from keelsync.operators.joins import salted_lookup_join
from keelsync.session import materialize, ensure_min_partitions

MIN_KEY_CHARS = 10
MAX_BROADCAST_BYTES = 128 << 20

_CandidateFilter = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def drop_repeated_lines(
    documents: DataFrame,
    min_key_chars: int = MIN_KEY_CHARS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` and `n_dropped`.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII
    whitespace, with A-Z lowercased. If a key of at least `min_key_chars` code points occurs in
    multiple documents, its lines are kept only in the document with the smallest `doc_id`.

    Every row is returned. A null or empty text counts as one empty line and is returned as an empty
    string. Rows with the same `doc_id` count as one document, and rows with a null `doc_id` are
    excluded from deduplication. The result is exact and does not depend on whether the Bloom
    filter fits in `max_broadcast_bytes`.
    """
    texts = ensure_min_partitions(documents.select(row_key(), clean_text()))
    candidates = materialize(
        find_candidate_duplicates(texts, min_key_chars, max_broadcast_bytes)
    )
    return _remove_lines(documents, _confirm_duplicates(candidates))


def find_candidate_duplicates(
    texts: DataFrame, min_key_chars: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the `row_key`, `line` number and `key` of each line in the duplicate Bloom filter."""
    row_key_field = f"row_key {texts.schema['row_key'].dataType.simpleString()}"
    hash_keys = partial(_distinct_hashes, min_key_chars)
    hashes = map_batches(texts, hash_keys, f"{row_key_field}, hashes array<bigint>")
    bloom_filter = DuplicateBloomFilter(materialize(hashes))

    if bloom_filter.folded_bytes <= max_broadcast_bytes:
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            bloom_filter.folded()
        )

        def is_candidate(_: pa.RecordBatch, line_hashes: np.ndarray) -> np.ndarray:
            return contains(broadcast_filter.value, line_hashes)

    else:
        texts = texts.join(bloom_filter.members_by("row_key"), "row_key")

        def is_candidate(batch: pa.RecordBatch, line_hashes: np.ndarray) -> np.ndarray:
            return np.isin(line_hashes, ragged.from_arrow(batch["hashes"])[1])

    select_candidates = partial(_candidate_lines, min_key_chars, is_candidate)
    return map_batches(
        texts, select_candidates, f"{row_key_field}, line int, key string"
    )


class _KeyedLines:
    """Keys, positions and hashes of the lines whose keys have at least `min_key_chars` chars."""

    def __init__(self, texts: pa.Array, min_key_chars: int):
        lines = pc.split_pattern(texts, "\n")
        line_offsets = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(
            pc.utf8_length(keys).to_numpy() >= min_key_chars
        )
        self.keys = keys.take(eligible_indices)
        self.offsets = np.searchsorted(eligible_indices, line_offsets)
        self.owners = ragged.owners(self.offsets)
        self.numbers = eligible_indices - line_offsets[self.owners]
        digests = map(xxh3_64_intdigest, ragged.as_bytes(self.keys))
        self.hashes = np.fromiter(digests, np.uint64, len(eligible_indices)).view(
            np.int64
        )


def _distinct_hashes(
    min_key_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in iter_chunks(batches):
        lines = _KeyedLines(batch["text"], min_key_chars)
        hashes = lines.hashes.tolist()
        distinct = [
            list(set(hashes[start:end])) for start, end in pairwise(lines.offsets)
        ]
        yield {"row_key": batch["row_key"], "hashes": distinct}


def _candidate_lines(
    min_key_chars: int,
    is_candidate: _CandidateFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in iter_chunks(batches):
        lines = _KeyedLines(batch["text"], min_key_chars)
        candidate_indices = np.flatnonzero(is_candidate(batch, lines.hashes))
        yield {
            "row_key": batch["row_key"].take(lines.owners[candidate_indices]),
            "line": lines.numbers[candidate_indices],
            "key": lines.keys.take(candidate_indices),
        }


def _confirm_duplicates(candidates: DataFrame) -> DataFrame:
    """Return, per `row_key`, the numbers of the `lines` whose key occurs in a smaller `doc_id`."""
    doc_id = F.col("row_key.doc_id")
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.min(doc_id).alias("first_id"), F.max(doc_id).alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )
    duplicates = salted_lookup_join(
        candidates, duplicate_keys, ["key"], "row_key"
    ).filter(doc_id > F.col("first_id"))
    return duplicates.groupBy("row_key").agg(F.collect_set("line").alias("lines"))


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    key, dropped, lines = (
        unique_column_name(documents, name) for name in ("_key", "_dropped", "_lines")
    )
    joined = documents.withColumn(key, row_key()).join(
        duplicates.toDF(key, dropped), key, "left"
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
    )
    output_columns = {
        "text": F.when(F.isnull(dropped), clean_text()).otherwise(deduplicated_text),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size(dropped)).cast("bigint"),
    }
    with_lines = joined.withColumn(lines, F.split(clean_text(), "\n"))
    return with_lines.withColumns(output_columns).drop(key, dropped, lines)
