"""Distributed connected components using alternating star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In addition, each
task contracts its local edges, starting before the first shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.groups import map_groups_in_batches
from shelfcast.sources.scratch import materialize

LINKS_PER_TASK = 250_000
_STARS = "node long, root long"


class DisjointSets:
    """Union-find over the indices 0 to `size - 1`, with each set rooted at its smallest member."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair of indices."""
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self._roots, left, right)
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root indices and their roots."""
        members = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return members, self._roots[members]


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Contract partition-local chunks of about `LINKS_PER_TASK` edges to stars and materialize."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= LINKS_PER_TASK:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return materialize(links.mapInArrow(contract_partition, _STARS), "stars")


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    union_find = DisjointSets(len(nodes))
    union_find.merge(*indices.reshape(2, -1))
    members, roots = union_find.spanning_links()
    return pa.record_batch({"node": nodes[members], "root": nodes[roots]})


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the minimum root of each node that has multiple roots, or both a root and children."""
    endpoints = stars.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    node_stats = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("n_links")
    )
    unconverged = node_stats.filter(
        F.col("lowest").isNotNull() & (F.col("n_links") > 1)
    )
    return unconverged.select(F.col("node").alias("root"), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (`left`, `right`), map each `node` to `root`, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the graph diameter. To handle
    skew, nodes are never grouped by root. They are matched to it in a join of two materialized
    tables, which adaptive query execution can split regardless of component size.
    """
    edges = materialize(links.selectExpr("left AS node", "right AS root"), "links")
    stars = _contract_local_components(
        edges.coalesce(1 + edges.count() // LINKS_PER_TASK)
    )
    while not (
        unconverged := materialize(_find_unconverged_nodes(stars), "unsettled")
    ).isEmpty():
        min_root = F.coalesce("lowest", "root").alias("root")
        edges = stars.join(unconverged, "root", "left").select("node", min_root)
        merged = map_groups_in_batches(
            edges, ["node"], lambda batch, _: [_to_star_edges(batch)], _STARS
        )
        stars = materialize(merged, "stars")
    return stars


def with_component_roots(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add `root`, the minimum value of the unique key column `node` in each row's component."""
    roots = connected_components(links).withColumnRenamed("node", node)
    return rows.join(roots, node, "left").withColumn("root", F.coalesce("root", node))
