"""Tests for SimHash grouping against all-pairs comparison, on synthetic texts and fingerprints."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from keelsync.llm.dedup.components import EDGE_SCHEMA, connected_components
from keelsync.llm.dedup.hamming import find_near_duplicate_edges
from keelsync.llm.dedup.simhash import drop_near_duplicates, near_duplicate_groups
from keelsync.session import create_local_dataframe, session_with
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def pairs_within_hamming_distance(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_connected_components(edges) -> dict[int, int]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize(
    ("distance", "settings"),
    [
        (4, {}),
        (4, {"block_size": 5}),
        (4, {"max_chance_meetings": 0}),
        (1, {}),
        (7, {}),
    ],
)
def test_edges_produce_same_components_as_all_pairs_comparison(
    spark, distance, settings
):
    rng, fingerprints = Random(distance), [0, -1, -(2**63), 2**63 - 1]

    def flip_bits(value: int, bits: range, count: int) -> int:
        return to_signed_int64(value ^ sum(1 << bit for bit in rng.sample(bits, count)))

    for count in list(range(distance + 3)) * 25:
        fingerprints += [
            base := to_signed_int64(rng.getrandbits(64)),
            flip_bits(base, range(64), count),
        ]
    fingerprints += [
        flip_bits(fingerprints[-1], range(30), rng.randrange(9)) for _ in range(200)
    ]
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, **settings)
    )
    assert reference_connected_components(edges) == reference_connected_components(
        pairs_within_hamming_distance(fingerprints, distance)
    )


def test_dense_group_produces_sparse_edge_set(spark):
    fingerprints_df = spark.range(1_024).toDF("fingerprint")
    assert (
        find_near_duplicate_edges(fingerprints_df, 4, block_size=100).count()
        < 10 * 1_024
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    no_coalesce_spark = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    shuffled_nodes = Random(0).sample(range(-30, 30), 60)
    edges = [*pairwise(shuffled_nodes), *pairwise(range(100, 140)), (7_000, 7_000)]
    edges += [(5_000, leaf) for leaf in range(1_000, 1_500)]
    actual = collect_sorted_rows(
        connected_components(
            create_local_dataframe(no_coalesce_spark, edges, EDGE_SCHEMA)
        )
    )
    assert actual == sorted(reference_connected_components(edges).items())


def test_assigns_fingerprint_and_min_doc_id_of_group(spark):
    texts = [generate_prose(n % 6, 400) + f" edit {n}" * (n % 4) for n in range(40)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_prose(0, 70_000), "A b", "a  B"]
        ),
        (3, texts[3]),
    ]
    rows += [(None, texts[0]), (None, "only this")]
    fingerprints = [simhash(text) for _, text in rows]
    roots = reference_connected_components(
        pairs_within_hamming_distance(fingerprints, 4)
    )
    assert roots

    def get_component_id(fingerprint: int) -> int | None:
        member_mask = [
            roots.get(other, other) == roots.get(fingerprint, fingerprint)
            for other in fingerprints
        ]
        doc_ids = [
            doc_id
            for (doc_id, _), is_member in zip(rows, member_mask, strict=True)
            if is_member
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    expected = [
        (row[0], fingerprint, get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (5, text_b),
        (8, None),
        (7, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted(row[:2] for row in deduplicated_rows) == [
        (2, text_a),
        (5, text_b),
        (7, ""),
    ]
    assert preserves_clashing_columns(deduplicated_rows)
