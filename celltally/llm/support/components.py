"""Distributed connected components, computed without collecting all links on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.support import arrays, tasks
from celltally.sources.scratch import staged

LINKS_PER_TASK = 1_000_000
# Per-node result of comparing two blocks: a node in the same component and the link count.
LINK_SUMMARY_SCHEMA = "node long, parent long, n_links long"
_LINKS_SCHEMA = "node long, parent long"


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `num_nodes - 1` with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Run `label_components` on a bipartite adjacency matrix, numbering columns after rows.

    Each node's first link resolves most of a dense matrix, so few other links are materialised.
    """
    num_rows = len(adjacency)
    nodes = np.arange(sum(adjacency.shape))
    if not adjacency.size:
        return nodes
    first_neighbours = np.append(
        adjacency.argmax(axis=1) + num_rows, adjacency.argmax(axis=0)
    )
    has_link = np.append(adjacency.any(axis=1), adjacency.any(axis=0))
    roots = label_components(len(nodes), nodes[has_link], first_neighbours[has_link])
    rows, columns = np.nonzero(adjacency & (roots[:num_rows, None] != roots[num_rows:]))
    return label_components(len(nodes), roots[rows], roots[columns + num_rows])[roots]


def merge_link_summaries(
    summaries: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a task's link summaries across blocks into one row per node in each coalesced batch."""
    for batch in tasks.coalesce_batches(summaries, LINKS_PER_TASK):
        nodes, codes, parents = _roots(batch)
        n_links = arrays.sum_by_code(codes, batch["n_links"].to_numpy(), len(nodes))
        yield pa.record_batch({"node": nodes, "parent": parents, "n_links": n_links})


def assign_clusters(summaries: DataFrame) -> DataFrame:
    """Return `node`, total `n_links` and `component_id` for each node in the link summaries."""
    totals_df = summaries.groupBy("node", "parent").agg(
        F.sum("n_links").alias("n_links")
    )
    totals_df = tasks.checkpoint_phase(totals_df, "links")
    degrees_df = totals_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return degrees_df.join(connected_components(totals_df), "node", "left").select(
        "node", "n_links", F.coalesce("parent", "node").alias("component_id")
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Reduce `(node, parent)` links to one link from each node to its component's smallest node.

    The root node itself has no output row. Each iteration contracts bounded partitions of links
    into stars, then points every node at its grandparent (pointer jumping). Links are partitioned
    by their larger endpoint, so the centre of a large star doesn't cause skew.
    """
    num_partitions = tasks.choose_partition_count(
        links.sparkSession, links.count(), links_per_task
    )
    links = tasks.map_batches(
        links.select("node", "parent"), _contract_batches, _LINKS_SCHEMA
    )
    while True:
        partitioned_df = links.withColumn(
            "share", tasks.hash_partition_id("node", num_partitions)
        )
        stars_df = staged(
            tasks.map_groups(partitioned_df, "share", _contract, _LINKS_SCHEMA), "stars"
        )
        if _are_disjoint(stars_df):
            return stars_df
        grandparents_df = (
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        links = stars_df.join(grandparents_df, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    children_df = stars_df.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("has_child")
    )
    roles_df = children_df.union(stars_df.select("parent", F.lit(0), F.lit(1)))
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return counts_df.filter(F.col("roles") > 1).count() == 0


def _roots(
    links: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, the index of each link's `node` among them, and their roots."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, codes = np.unique(endpoints, return_inverse=True)
    left, right = codes.reshape(2, len(links))
    return nodes, left, nodes[label_components(len(nodes), left, right)]


def _contract(links: pa.Table | pa.RecordBatch) -> dict:
    nodes, _, parents = _roots(links)
    return {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}


def _contract_batches(batches):
    return (pa.record_batch(_contract(batch)) for batch in batches)
