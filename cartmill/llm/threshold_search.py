"""Exact top-k search by inner product with the threshold algorithm of Fagin, Lotem and Naor (2001).

Rows and queries are each partitioned into blocks of bounded size. For each tile (a query block paired with a row
block), a task sorts the rows by every dimension and runs the queries against those sorted lists. Spark then merges the
per-tile top-k results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    least,
    lit,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from cartmill.llm.batches import to_padded_matrix
from cartmill.llm.vectors import explode_range, is_finite
from cartmill.runtime import checkpoint_dataframe, get_shuffle_partitions

MIN_BLOCK_ROWS = 4096
# A block with this many components uses 32 MB, and a task needs a few times that.
MAX_BLOCK_COMPONENTS = 2**22
NO_ROW = -1

_SCORE_LIMIT = 2**62
_SCORE_BATCH_SIZE = 2**19
_RESULT_COLUMNS = ("query_id", "query_hash", "vec_id", "copies", "score")


def top_k_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers, and ties go to the smaller id. A query never matches a row with
    its own id. Rows with a null id, a null vector, or a null or non-finite component are dropped, and short vectors
    are zero-padded. Duplicate queries are deduplicated, while each duplicate row gets its own rank. If either input is
    empty, so is the result. Raises an error if components are large enough for a score to overflow 64 bits.

    ``block_rows`` affects only how the work is partitioned, and defaults to the result of ``choose_block_rows``.
    """
    query_vectors, n_queries, query_width = _quantize_vectors(queries, scale)
    row_vectors, n_rows, row_width = _quantize_vectors(rows, scale)
    tile_cols = ("query_block", "row_block")
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    block_rows = block_rows or choose_block_rows(
        n_queries * n_rows, max(query_width, row_width), n_partitions
    )
    n_query_blocks, n_row_blocks = (
        max(math.ceil(count / block_rows), 1) for count in (n_queries, n_rows)
    )
    query_vectors = query_vectors.withColumn(
        "query_block", _assign_block(n_query_blocks)
    ).withColumn("row_block", explode_range(n_row_blocks))
    row_vectors = row_vectors.withColumn(
        "row_block", _assign_block(n_row_blocks)
    ).withColumn("query_block", explode_range(n_query_blocks))
    # Tiles are compute-heavy relative to their size in bytes, so Spark must not coalesce these partitions.
    tiles = (
        query_vectors.repartition(n_partitions, *tile_cols)
        .groupBy(*tile_cols)
        .cogroup(row_vectors.repartition(n_partitions, *tile_cols).groupBy(*tile_cols))
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    candidates = tiles.applyInArrow(
        lambda tile_queries, tile_rows: _search_tile(k, tile_queries, tile_rows), schema
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    exploded = candidates.withColumn("copy", explode_range(least("copies", lit(k))))
    ranked = exploded.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def choose_block_rows(n_pairs: int, width: int, n_partitions: int) -> int:
    """Return the largest block size that fits in memory and still gives every task a tile.

    Each side is shuffled once per block of the other, so doubling the block size halves the shuffle volume.
    """
    return min(
        max(math.isqrt(n_pairs // n_partitions), MIN_BLOCK_ROWS),
        math.ceil(MAX_BLOCK_COMPONENTS / width),
    )


def _quantize_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Quantize and deduplicate valid rows. Return them with ``copies``, plus their row count and maximum width."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    distinct = checkpoint_dataframe(
        valid_vectors.groupBy(col("vec_id").cast("long"), quantized).agg(
            F.count("*").alias("copies")
        )
    )
    count, width = distinct.agg(F.count("*"), F.max(size("vector"))).first()
    return distinct.withColumn("hash", xxhash64("vec_id", "vector")), count, width or 1


def _assign_block(n_blocks: int) -> Column:
    return pmod("hash", lit(n_blocks)).cast("int")


def _search_tile(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    if not (len(queries) and len(rows)):
        return pa.schema([(name, pa.int64()) for name in _RESULT_COLUMNS]).empty_table()
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, rows)
        ),
    )
    index = SortedLists(
        to_padded_matrix(rows["vector"], width), rows["vec_id"].to_numpy()
    )
    top_rows, scores, _ = index.search(
        to_padded_matrix(queries["vector"], width), k, queries["vec_id"].to_numpy()
    )
    match_idx = np.nonzero(top_rows != NO_ROW)
    matched_queries = queries.select(["vec_id", "hash"]).take(match_idx[0])
    matched_rows = rows.select(["vec_id", "copies"]).take(top_rows[match_idx])
    return pa.table(
        [*matched_queries.columns, *matched_rows.columns, scores[match_idx]],
        names=_RESULT_COLUMNS,
    )


class SortedLists:
    """An index over integer vectors that stores row indices in ascending order of each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self._vectors, self._ids = vectors, ids
        self._lists = np.ascontiguousarray(np.argsort(vectors.T, axis=1))
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def search(
        self, queries: np.ndarray, k: int, own_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k rows (padded with ``NO_ROW``), their scores, and the number of rows scanned.

        All lists are scanned in lockstep, descending for positive query components and ascending for negative ones,
        and each row is scored when first seen. The values at the current depth give an upper bound on the score of any
        unseen row. A query stops once that threshold is strictly below its kth score, since an unseen tie could have a
        smaller id. The depth doubles between checks, so the scan goes at most twice as deep as necessary. Active
        queries share each scan, so scoring is a single matrix multiplication.
        """
        score_bound = (np.abs(queries.astype(float)) @ self._largest).max()
        if score_bound >= _SCORE_LIMIT:
            raise OverflowError("Scores do not fit in 64 bits. Lower the scale.")
        # float64 multiplication is much faster, and is exact as long as no partial sum can exceed 2^53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        top_rows = np.full((len(queries), k), NO_ROW)
        scores = np.full((len(queries), k), -_SCORE_LIMIT)
        active = np.arange(len(queries))
        n_scanned = np.zeros(len(queries), np.int64)
        unseen = np.ones(len(self._ids), bool)
        depth = 0
        next_depth = 1
        while len(active) and unseen.any():
            active_queries = queries[active]
            new_rows = np.flatnonzero(
                self._appearing(active_queries, depth, next_depth) & unseen
            )
            unseen[new_rows] = False
            n_scanned[active] += len(new_rows)
            new_vectors = self._vectors[new_rows].T.astype(dtype)
            for batch in np.array_split(
                active, 1 + len(active) * len(new_rows) // _SCORE_BATCH_SIZE
            ):
                products = queries[batch].astype(dtype) @ new_vectors
                top_rows[batch], scores[batch] = self._keep_best(
                    top_rows[batch], scores[batch], new_rows, products, own_ids[batch]
                )
            active = active[
                self._thresholds(active_queries, next_depth) >= scores[active, -1]
            ]
            depth = next_depth
            next_depth = min(2 * next_depth, len(unseen))
        return top_rows, scores, n_scanned

    def _appearing(
        self, queries: np.ndarray, depth: int, next_depth: int
    ) -> np.ndarray:
        """Return a mask of rows between two scan depths. All-zero queries have no scan direction and need every row."""
        mask = np.full(len(self._ids), not queries.any())
        mask[self._lists[:, ::-1][(queries > 0).any(axis=0), depth:next_depth]] = True
        mask[self._lists[(queries < 0).any(axis=0), depth:next_depth]] = True
        return mask

    def _thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row still unseen after scanning to ``depth``."""
        low, high = (
            self._vectors[self._lists[:, position], np.arange(len(self._lists))]
            for position in (depth - 1, -depth)
        )
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low

    def _keep_best(
        self,
        top_rows: np.ndarray,
        scores: np.ndarray,
        new_rows: np.ndarray,
        products: np.ndarray,
        own_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``new_rows`` into each query's top k. Only candidates that outrank its kth result are sorted."""
        query, column = np.divmod(
            np.flatnonzero(products >= scores[:, -1:].astype(products.dtype)),
            len(new_rows),
        )
        row = new_rows[column]
        score = products[query, column].astype(np.int64)
        outranks_kth = (score > scores[query, -1]) | (
            self._ids[row] < self._ids[top_rows[query, -1]]
        )
        is_candidate = outranks_kth & (self._ids[row] != own_ids[query])
        query_idx, rank_idx = np.indices(top_rows.shape)
        query = np.append(query_idx, query[is_candidate])
        row = np.append(top_rows, row[is_candidate])
        score = np.append(scores, score[is_candidate])
        order = np.lexsort((self._ids[row], -score, query))
        top_idx = order[np.searchsorted(query[order], query_idx[:, :1]) + rank_idx]
        return row[top_idx], score[top_idx]
