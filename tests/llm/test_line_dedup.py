"""Tests for line deduplication against a pure Python reference, using synthetic texts."""

from random import Random

import numpy as np
import pytest

from keelsync.llm.dedup.bloom import DuplicateBloomFilter, contains
from keelsync.llm.dedup.lines import MAX_BROADCAST_BYTES, drop_repeated_lines
from keelsync.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

SHARED_LINES = [
    "A common footer line",
    "\ta COMMON footer line \r",
    "\u00a0A common footer line",
    "ÄÖÜ is not lowered",
    "äöü is not lowered",
    "ééééééééé",
    "éééééééééé",
    "",
]


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    min_id_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            min_id_by_line[normalize(line)] = min(
                doc_id, min_id_by_line.get(normalize(line), doc_id)
            )
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalize(x)) < 10
            or min_id_by_line[normalize(x)] == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_keeps_duplicate_lines_only_in_lowest_id_document(spark, max_broadcast_bytes):
    rng = Random(0)
    texts = (
        "\n".join([generate_prose(n, 9), *rng.choices(SHARED_LINES, k=4)])
        for n in range(65)
    )
    rows = list(enumerate(texts, start=-5))
    long_text = "\n".join(f"line number {n % 40_000}" for n in range(50_000))
    rows += [(100, long_text), (99, long_text[::-1] + long_text[:400_000])]
    rows += [
        *rows[:8],
        (None, rows[0][1]),
        (3, rows[0][1]),
        *enumerate(EDGE_CASE_TEXTS * 2, 200),
    ]

    docs_df = with_clashing_columns(documents(spark, rows))
    result_rows = drop_repeated_lines(
        docs_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(reference_line_dedup(rows), key=repr)
    assert preserves_clashing_columns(result_rows)


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 300_000)
    duplicate_hashes = hashes[:3_000]
    unique_hashes = hashes[3_000:]
    chunks = [
        *np.split(hashes, 300),
        *np.split(duplicate_hashes, 10),
        *[duplicate_hashes[:1]] * 500,
    ]
    hashes_df = create_local_dataframe(
        spark, [(chunk.tolist(),) for chunk in chunks], "hashes array<bigint>"
    )
    folded_filter = DuplicateBloomFilter(hashes_df.coalesce(4)).folded()
    assert contains(folded_filter, duplicate_hashes).all()
    assert contains(folded_filter, unique_hashes).mean() < 0.01
    assert folded_filter.nbytes < hashes.nbytes / 10
