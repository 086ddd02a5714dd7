"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common.frames import Columns, map_batches
from keelsync.operators.joins import salted_lookup_join
from keelsync.session import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no output row.

    `edges` has the same two columns and is undirected. Each iteration contracts the edges in each
    partition into stars, then points each node at its root's root (pointer jumping). Edges are
    partitioned by leaf node, so a very large component is never concentrated in one task.
    """
    while True:
        stars = materialize(
            map_batches(edges.repartition("node"), _contract_batches, EDGE_SCHEMA)
        )
        unconverged = materialize(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        joined = salted_lookup_join(stars, unconverged, ["root"], "node")
        edges = joined.select("node", F.coalesce("next_root", "root").alias("root"))


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[Columns]:
    """Contract edges into stars in bounded memory, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += len(edges[0])
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.concatenate(buffer, axis=1))
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(np.concatenate(buffer, axis=1))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the `next_root` of each node that has multiple roots or is both a leaf and a root."""
    as_leaf = F.struct(F.col("node").alias("root"), F.col("root").alias("leads_to"))
    as_root = F.struct("root", F.lit(None).cast("bigint").alias("leads_to"))
    return (
        stars.select(F.inline(F.array(as_leaf, as_root)))
        .groupBy("root")
        .agg(F.min("leads_to").alias("next_root"), F.count("*").alias("links"))
        .filter(F.isnotnull("next_root") & (F.col("links") > 1))
        .drop("links")
    )
