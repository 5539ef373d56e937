"""Near-duplicate embedding detection with collision-counting LSH on sorted projections (after Huang et al., 2015).

Unit vectors are projected onto random directions and sorted along each. Two vectors collide on a projection if one lies
in the window centred on the other. Similar vectors collide on most projections and unrelated ones on few, so only pairs
that reach a collision threshold are verified by cosine similarity. The threshold is derived from the requested recall.

A window covers a fixed fraction of the sorted rows, so counting over a whole table would take quadratic time. Vectors
are therefore first hashed into buckets (cells) of bounded size by the signs of additional projections, in several hash
tables (the ``dealing`` column), and counted per cell. Calibration accounts for pairs that never share a cell. Bucketing
shuffles only a sketch of one byte per projection; full vectors are fetched only for rows in a candidate pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from cartmill.llm.batches import to_padded_matrix
from cartmill.llm.components import add_component_min_label, union_links
from cartmill.llm.lookups import join_lookup
from cartmill.llm.vectors import explode_range, is_finite
from cartmill.operators.joins import prefilter_by_batch_keys
from cartmill.runtime import checkpoint_dataframe, get_shuffle_partitions

CELL_ROWS = 2048

_PROJECTIONS = 32
# Half the width of a window, in standard deviations of the projected distance of a pair at the cosine threshold.
_WINDOW_DEVIATIONS = 1.8
# Sketch resolution, as a fraction of a standard deviation. Windows are rounded outwards, so no collision is lost.
_QUANTIZATION_STEP = 1 / 32
_VERIFY_BATCH_SIZE = 256

_TILE_COLUMNS = ("dealing", "cell", "low", "high")
_MEMBER_SCHEMA = "dealing int, cell long, low long, high long, block long, node long"


def find_embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate ``vectors`` (``vec_id``, ``embedding``) into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked only if their double-precision cosine similarity is at least ``min_cosine``. A pair exactly at the
    threshold is found with probability ``recall`` at any table size, a closer pair with higher probability, and exact
    duplicates always. ``component_id`` is the smallest id in the component, and ``kept`` marks the rows with that id.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Short vectors are
    zero-padded. Duplicate rows link to each other and get the same result. A row with a null id can be linked but is
    not kept. Other columns are ignored, and empty input gives empty output.
    """
    embedding = col("embedding")
    is_valid = is_finite(embedding) & exists(embedding, lambda x: x != 0)
    digest = when(
        is_valid, struct(*(xxhash64(lit(salt), embedding) for salt in range(2)))
    )
    rows = vectors.select(
        col("vec_id").cast("long"), "embedding", digest.alias("digest")
    )
    deduplicated = (
        rows.filter(is_valid)
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("label"),
            count("*").alias("copies"),
        )
    )
    nodes = checkpoint_dataframe(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )
    n_nodes, width = nodes.agg(count("*"), F.max(size("embedding"))).first()

    projections = RandomProjections.calibrated(
        n_nodes, width or 1, min_cosine, recall, cell_rows, seed
    )
    links = checkpoint_dataframe(_find_links_per_tile(nodes, projections))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = add_component_min_label(nodes.drop("embedding"), links)
    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    linked = join_lookup(labelled, degrees, ["node"], ["node"], n_nodes).select(
        "digest", "smallest", n_links
    )

    component_id = coalesce("smallest", "vec_id")
    return join_lookup(
        rows.drop("embedding"),
        linked.filter(col("n_links") > 0),
        ["digest"],
        ["vec_id"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _find_links_per_tile(nodes: DataFrame, projections: RandomProjections) -> DataFrame:
    """Return each tile's linked nodes, with their link count and ``other``, their component's root in that tile.

    Near-duplicates hash to the same cells however many there are, which causes skew. An oversized cell is split into
    blocks, and each pair of blocks forms a tile. Tiles emit one row per node rather than one per link.
    """

    @arrow_udf("struct<sketch: binary, cells: array<long>>")
    def project(embeddings: pa.Array) -> pa.Array:
        rows = projections.rows(pa.chunked_array([embeddings]))
        sketches = pa.array(
            [sketch.tobytes() for sketch in projections.sketches(rows)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sketches, pa.array(list(projections.cells(rows)))], ["sketch", "cells"]
        )

    def group_by_tile(members: DataFrame) -> GroupedData:
        # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
        return members.repartition(
            get_shuffle_partitions(nodes.sparkSession), *_TILE_COLUMNS
        ).groupBy(*_TILE_COLUMNS)

    projected = checkpoint_dataframe(
        nodes.select("node", project("embedding").alias("projected"))
    )
    bucketed = projected.select(
        "node",
        "projected.sketch",
        posexplode("projected.cells").alias("dealing", "cell"),
    )
    oversized = (
        bucketed.groupBy("dealing", "cell")
        .count()
        .filter(col("count") > 2 * projections.cell_rows)
    )
    block_counts = oversized.select(
        "dealing", "cell", ceil(col("count") / projections.cell_rows).alias("n_blocks")
    )
    n_blocks = coalesce("n_blocks", lit(1))
    blocked = join_lookup(bucketed, block_counts, ["dealing", "cell"], ["node"]).select(
        "*",
        pmod(xxhash64("node"), n_blocks).alias("block"),
        explode_range(n_blocks).alias("facing"),
    )
    tiled = blocked.withColumns(
        {"low": least("block", "facing"), "high": greatest("block", "facing")}
    )
    tiles = group_by_tile(tiled.select(*_TILE_COLUMNS, "block", "node", "sketch"))
    candidates = checkpoint_dataframe(
        tiles.applyInArrow(
            lambda tile: projections.with_candidates(tile), _MEMBER_SCHEMA
        )
    )

    vectors = prefilter_by_batch_keys(
        nodes.select("node", "copies", "embedding"),
        candidates,
        ["node"],
        candidates.count(),
    )
    candidate_tiles = group_by_tile(candidates.join(vectors, "node"))
    return candidate_tiles.applyInArrow(
        lambda tile: projections.link(tile), "node long, other long, n_links long"
    )


@dataclass(frozen=True)
class RandomProjections:
    """LSH parameters and match thresholds. Every task regenerates the random projections from the seed."""

    width: int
    min_cosine: float
    half_window: int
    min_collisions: int
    cell_rows: int
    cell_bits: int
    dealings: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        n_rows: int,
        width: int,
        min_cosine: float,
        recall: float,
        cell_rows: int,
        seed: int,
    ) -> RandomProjections:
        """Derive parameters that split the false-negative budget evenly between collision counting and bucketing.

        On a Gaussian projection, the difference of two unit vectors is normal with their true distance as its standard
        deviation, so a pair's collision count is binomial. They have the same sign with probability 1 - angle / pi.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1.")
        max_miss_rate = (1 - recall) / 2
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        collision_pmf = [
            math.comb(_PROJECTIONS, n) * p**n * (1 - p) ** (_PROJECTIONS - n)
            for n in range(_PROJECTIONS)
        ]
        min_collisions = int((np.cumsum(collision_pmf) <= max_miss_rate).sum())

        cell_bits = math.ceil(math.log2(max(n_rows / cell_rows, 1)))
        table_miss_rate = 1 - (1 - math.acos(min_cosine) / math.pi) ** cell_bits
        n_tables = (
            math.ceil(math.log(max_miss_rate) / math.log(table_miss_rate))
            if cell_bits
            else 1
        )
        half_window = math.ceil(
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * min_cosine) / _QUANTIZATION_STEP
        )
        return cls(
            width,
            min_cosine,
            half_window,
            min_collisions,
            cell_rows,
            cell_bits,
            n_tables,
            seed,
        )

    def rows(self, embeddings: pa.ChunkedArray) -> np.ndarray:
        """Return the vectors as doubles, each scaled by a power of two to avoid overflow or underflow when squared."""
        rows = to_padded_matrix(embeddings, self.width).astype(np.float64)
        return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's cell id in each hash table."""
        signs = (rows @ self._lines(0, self.dealings * self.cell_bits)) > 0
        return signs.reshape(len(rows), self.dealings, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )

    def sketches(self, rows: np.ndarray) -> np.ndarray:
        """Return the projections of each normalized row, quantized to int8."""
        projected = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ self._lines(
            1, _PROJECTIONS
        )
        return np.floor(projected / _QUANTIZATION_STEP).clip(-128, 127).astype(np.int8)

    def with_candidates(self, tile: pa.Table) -> pa.Table:
        """Return the tile rows whose ``sketch`` reaches the collision threshold with another row's."""
        sketches = np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.int8).reshape(
            len(tile), _PROJECTIONS
        )
        queries, others, candidate_bits = self._count(tile, sketches)
        matched = np.flatnonzero(
            _unpack_bitsets(np.bitwise_or.reduce(candidate_bits, keepdims=True))
        )
        return tile.drop_columns("sketch").take(
            np.union1d(queries[candidate_bits.any(axis=1)], others[matched])
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by cosine similarity and return each linked node's root and link count."""
        rows = self.rows(tile["embedding"])
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        table_idx, low, high = (
            tile[name][0].as_py() for name in ("dealing", "low", "high")
        )
        norms = np.linalg.norm(rows, axis=1)
        cells = self.cells(rows)
        queries, others, candidate_bits = self._count(tile, self.sketches(rows))

        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        matched_queries = np.flatnonzero(candidate_bits.any(axis=1))
        for start in range(0, len(matched_queries), _VERIFY_BATCH_SIZE):
            batch = matched_queries[start : start + _VERIFY_BATCH_SIZE]
            candidates = _unpack_bitsets(candidate_bits[batch])
            matched = np.flatnonzero(candidates.any(axis=0))
            left, right = queries[batch], others[matched]
            cosines = rows[left] @ rows[right].T / np.outer(norms[left], norms[right])
            links = (
                candidates[:, matched]
                & (cosines >= self.min_cosine)
                & ((low < high) | (left[:, None] < right))
            )
            # Deduplicate across hash tables: count a pair only in the first table where it shares a cell.
            for earlier_cells in cells.T[:table_idx]:
                links &= earlier_cells[left, None] != earlier_cells[right]
            left_idx, right_idx = np.nonzero(links)
            left, right = left[left_idx], right[right_idx]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_links(roots, left, right)
        is_linked = n_links > 0
        return pa.table(
            {
                "node": node_ids[is_linked],
                "other": node_ids[roots[is_linked]],
                "n_links": n_links[is_linked],
            }
        )

    def _count(
        self, tile: pa.Table, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of both blocks (possibly the same) and candidate bitsets, excluding self-pairs."""
        block = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        queries = np.flatnonzero(block == low)
        others = np.flatnonzero(block == high)
        candidate_bits = find_collision_candidates(
            sketches[queries], sketches[others], self.half_window, self.min_collisions
        )
        if low == high:
            candidate_bits[queries, queries // 64] ^= _bit_mask(queries)
        return queries, others, candidate_bits

    def _lines(self, stream_id: int, n_projections: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (self.width, n_projections)
        )


def find_collision_candidates(
    queries: np.ndarray, others: np.ndarray, half_window: int, min_collisions: int
) -> np.ndarray:
    """Return, per query, a bitset of the ``others`` in its window on at least ``min_collisions`` projections (columns).

    A window is a range of the sorted projection, hence the difference of two prefixes. The counters are bit-sliced,
    64 pairs to a word, and initialized to overflow at ``min_collisions``.
    """
    shape = (len(queries), len(others) // 64 + 1)
    n_bits = min_collisions.bit_length()
    initial_count = (1 << n_bits) - min_collisions
    bit_planes = [
        np.full(shape, (2**64 - 1) * (initial_count >> bit & 1), np.uint64)
        for bit in range(n_bits)
    ]
    candidate_bits = np.zeros(shape, np.uint64)
    for centres, values in zip(
        queries.T.astype(np.int64), others.T.astype(np.int64), strict=True
    ):
        order = np.argsort(values)
        prefixes = np.zeros((len(order) + 1, shape[1]), np.uint64)
        prefixes[np.arange(1, len(order) + 1), order // 64] = _bit_mask(order)
        np.bitwise_or.accumulate(prefixes, out=prefixes)
        window_start = np.searchsorted(values[order], centres - half_window, "left")
        window_end = np.searchsorted(values[order], centres + half_window, "right")
        carry = prefixes[window_end] ^ prefixes[window_start]
        for plane in bit_planes:
            plane ^= carry
            carry &= ~plane
        candidate_bits |= carry
    return candidate_bits


def _bit_mask(indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (indices % 64).astype(np.uint64)


def _unpack_bitsets(bitsets: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitsets.view(np.uint8), axis=1, bitorder="little").view(bool)
