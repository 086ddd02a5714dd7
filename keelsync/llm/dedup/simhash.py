"""Near-duplicate document detection using SimHash over word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import (
    Columns,
    row_key,
    unique_column_name,
    clean_text,
    with_computed_columns,
)
from keelsync.llm.dedup.components import connected_components
from keelsync.llm.dedup.hamming import find_near_duplicate_edges
from keelsync.operators.joins import salted_lookup_join
from keelsync.session import materialize, ensure_min_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each document.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest `doc_id` in the connected component. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate input rows are preserved. Rows with a null
    `doc_id` also form edges, but `component_id` is null only if every ID in the component is null.
    """
    grouped = _with_first_of_group(documents, shingle_words, max_distance)
    component_id = F.col("first_key.doc_id").alias("component_id")
    return grouped.select("row_key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest `doc_id`."""
    grouped = _with_first_of_group(documents, shingle_words, max_distance)
    key = unique_column_name(documents, "_key")
    row_num = unique_column_name(documents, "_copy")
    first_keys = (
        grouped.filter(F.col("row_key") == F.col("first_key"))
        .select("row_key")
        .toDF(key)
    )
    return (
        documents.withColumn(key, row_key())
        .join(first_keys.distinct(), key, "left_semi")
        .withColumn(row_num, F.row_number().over(Window.partitionBy(key).orderBy(key)))
        .filter(F.col(row_num) == 1)
        .drop(key, row_num)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A short text forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words) for text in ragged.as_bytes(texts)
        ]
    }


def _with_first_of_group(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `row_key` and `fingerprint`, with its group's canonical `first_key`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = ensure_min_partitions(documents.select(row_key(), clean_text()))
    hash_texts = partial(_fingerprints, shingle_words)
    fingerprints = with_computed_columns(
        texts, hash_texts, "fingerprint bigint", F.col("text")
    )
    fingerprints = materialize(fingerprints.drop("text"))

    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = salted_lookup_join(fingerprints, roots, ["fingerprint"], "row_key")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    null_ids_last = F.struct(F.isnull("row_key.doc_id"), "row_key")
    first_keys = with_roots.groupBy("root").agg(
        F.min(null_ids_last)["row_key"].alias("first_key")
    )
    return salted_lookup_join(with_roots, first_keys, ["root"], "row_key")
