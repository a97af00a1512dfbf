"""Connected components for a distributed edge list or a small adjacency matrix."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from dimsync.plans.small import MAX_BROADCAST_BYTES
from dimsync.plans.staging import materialize, materialize_pass

_MAX_BROADCAST_NODES = MAX_BROADCAST_BYTES // 32


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest ID in its component.

    Roots have no row of their own. A node's parent is its lowest neighbour. Each pass replaces
    edge endpoints with their parents (Liu and Tarjan, 2019) until every component is a star.
    Long chains halve in length on each pass, and the number of edges never grows.
    """
    edges = _orient_edges(links, *links.columns)
    for iteration in count(1):
        edges = materialize_pass(edges, iteration)
        parents = materialize(_find_unconverged_parents(edges))
        num_unconverged = parents.count()
        if not num_unconverged:
            break
        # If too large to broadcast, both sides are file-backed, so Spark can split skewed partitions.
        parents = (
            broadcast(parents) if num_unconverged <= _MAX_BROADCAST_NODES else parents
        )
        joined = edges.join(parents.toDF("node", "node_parent"), "node", "left").join(
            parents.toDF("root", "root_parent"), "root", "left"
        )
        # Keep each node's edge to its parent and reattach its other edges to that parent.
        new_node = when(col("root") != col("node_parent"), col("node_parent"))
        edges = _orient_edges(
            joined, coalesce(new_node, "node"), coalesce("root_parent", "root")
        )
    return edges


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _orient_edges(links: DataFrame, *endpoints: Column | str) -> DataFrame:
    edges = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return edges.filter("node <> root").distinct()


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parent of each node that has a parent and a degree greater than one."""
    as_node = struct(col("node").alias("id"), col("root").alias("parent"))
    as_root = struct(col("root").alias("id"), lit(None).alias("parent"))
    endpoints = edges.select(inline(array(as_node, as_root)))
    node_stats = endpoints.groupBy("id").agg(
        F.min("parent"), F.count("*").alias("links")
    )
    return node_stats.filter("links > 1").drop("links").dropna()
