"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.workers import map_groups
from starsift.operators.lookups import broadcast_if_small
from starsift.sources.scratch import ScratchTables

EDGES_PER_PART = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` has two non-null bigint columns. Each iteration hash-partitions the edges by their
    larger endpoint and contracts each partition into star graphs. The `home` column flags a node's
    row in the partition it hashes to. Pointer jumping then redirects each edge to the root in its
    target's `home` row, which halves path lengths. The root of a large component is only ever
    looked up, so its edges are never shuffled into a single task.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    scratch_tables = ScratchTables(edges.sparkSession, "components")
    links = scratch_tables.write(edges.select(*endpoints).filter("node != root"))
    num_partitions = max(parallelism, math.ceil(links.count() / EDGES_PER_PART))
    while True:
        partition_id = (
            F.pmod(F.xxhash64("node"), F.lit(num_partitions)).cast("int").alias("part")
        )
        partitioned_df = links.select(partition_id, "node", "root").repartitionById(
            num_partitions, "part"
        )
        star_edges = map_groups(
            partitioned_df,
            ["part"],
            _contract_edges,
            "node long, root long, home boolean",
        )
        star_edges = scratch_tables.advance(star_edges)
        parent_lookup = (
            star_edges.filter("home").select("node", "root").toDF("root", "next")
        )
        joined_df = star_edges.join(broadcast_if_small(parent_lookup), "root", "left")
        if joined_df.filter(~F.col("home") | F.col("next").isNotNull()).isEmpty():
            return star_edges.select("node", "root")
        links = joined_df.select("node", F.coalesce("next", "root").alias("root"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on pairs of indices. `roots` maps each index to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, (src_indices, dst_indices) = np.unique(endpoints, return_inverse=True)
    roots = union_sets(np.arange(len(nodes)), src_indices, dst_indices)
    is_home_partition = np.zeros(len(nodes), bool)
    is_home_partition[src_indices] = True
    star_edges = pa.table(
        {"node": nodes, "root": nodes[roots], "home": is_home_partition}
    )
    return star_edges.filter(nodes[roots] != nodes)
