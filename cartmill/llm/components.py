"""Distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from cartmill.llm.lookups import join_lookup
from cartmill.runtime import checkpoint_dataframe


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge links into a task-local union-find forest, where ``roots[i]`` is the smallest index connected to ``i``.

    A task emits this forest instead of its links, so a dense component costs one row per node rather than one per pair.
    """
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


def add_component_min_label(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum label in each node's connected component, to ``nodes`` (``node``, ``label``).

    ``links`` has the long columns ``node`` and ``other``. ``nodes`` is read twice and should be checkpointed.
    """
    stars, n_edges = _contract_to_stars(links)
    with_roots = join_lookup(
        nodes, stars.toDF("node", "root"), ["node"], ["node"], n_edges
    )
    leaf_labels = (
        with_roots.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("label").alias("smallest"))
    )
    root_labels = join_lookup(
        nodes.select(col("node").alias("root"), "label"),
        leaf_labels,
        ["root"],
        ["root"],
        n_edges,
    )
    min_labels = root_labels.dropna(subset="smallest").select(
        "root", least("label", "smallest").alias("smallest")
    )
    labelled = join_lookup(
        with_roots.withColumn("root", coalesce("root", "node")),
        min_labels,
        ["root"],
        ["node"],
        n_edges,
    )
    return labelled.withColumn("smallest", coalesce("smallest", "label")).drop("root")


def _contract_to_stars(links: DataFrame) -> tuple[DataFrame, int]:
    """Return edges that point every node directly at the smallest node in its component, and the edge count.

    Uses the alternating large-star and small-star steps of Kiveris et al. (2014). They never add edges, and each
    iteration halves a chain. Neighbours are only ever aggregated to their minimum, so high-degree nodes stay cheap.
    """
    endpoints = greatest("node", "other").alias("high"), least("node", "other").alias(
        "low"
    )
    edges = links.filter(col("node") != col("other")).select(*endpoints)
    while True:
        edges = checkpoint_dataframe(edges.distinct())
        n_edges, n_unconverged = _convergence_stats(edges)
        if not n_unconverged:
            return edges, n_edges
        large_star = join_lookup(
            edges,
            _min_neighbours(edges).toDF("low", "lowest"),
            ["low"],
            ["high"],
            n_edges,
        )
        large_star = large_star.select("high", coalesce("lowest", "low").alias("low"))
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = (
            join_lookup(
                large_star, _min_neighbours(large_star), ["high"], ["low"], n_edges
            )
            .select(new_high, "lowest")
            .toDF("high", "low")
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("down"), count("*").alias("degree")
    )
    n_edges, n_unconverged = degrees.agg(
        F.sum("down"), count_if((col("down") > 0) & (col("degree") > 1))
    ).first()
    return n_edges or 0, n_unconverged
