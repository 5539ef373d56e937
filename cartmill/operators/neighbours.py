"""Find the k nearest neighbours of every point by Euclidean distance, without an all-pairs comparison.

1. Partition the space into a hierarchy of cells, level by level, until each holds at most about a thousand points.
2. Search each point's home cell. The distance to its k-th nearest neighbour there becomes its search radius.
3. Traverse the hierarchy and search the cells whose bounding box is within that radius.

In high dimensions most boxes are within the radius, so an exact search approaches brute force. By default a point
probes only the most promising cells, whose number less than doubles when the data grows eightfold. Cells and bounding
boxes stay in DataFrames, and the number of rows per task is bounded no matter how many points probe the same cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    substring_index,
    when,
    xxhash64,
)

from cartmill.operators import cell_kernels
from cartmill.operators.joins import salted_join
from cartmill.runtime import (
    checkpoint_dataframe,
    create_local_dataframe,
    get_shuffle_partitions,
)

# Serialize the kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(cell_kernels)

CELL_SIZE = 512
FANOUT = 256
SAMPLES_PER_CHILD = 64
ROWS_PER_SHARD = 32_768
ROWS_PER_TASK = 200_000
MAX_BROADCAST_CELLS = 1_000_000

_ROOT_CELL = "0"
_POINTS_SCHEMA = "id bigint, vector array<double>"
_QUERIES_SCHEMA = "id bigint, vector binary, home string, radius double"
_PAIRS_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_size: int = CELL_SIZE,
    fanout: int = FANOUT,
    exact: bool = False,
) -> DataFrame:
    """Return ``id``, ``neighbour_rank`` (1 to ``k``), ``neighbour_id`` and ``distance`` for ``(id, vector)`` points.

    Reported distances are exact. Unless ``exact`` is set, a few percent of them exceed the optimum by more than 5%.
    Duplicate points are neighbours at distance 0. ``points`` is read several times, so it should be cheap to evaluate.
    """
    # Keep at most k + 1 copies of a point: further duplicates affect no distances, and no split could separate them.
    copy_no = row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    root_points = points.withColumns({"copy_no": copy_no, "cell": lit(_ROOT_CELL)})
    search_points = checkpoint_dataframe(root_points.filter(col("copy_no") <= k + 1))
    num_points, max_copies = search_points.agg(count("*"), F.max("copy_no")).first()

    assigned, cells_per_level = _assign_cells(
        search_points.drop("copy_no"),
        num_points,
        max(cell_size, 2 * (k + 1)),
        fanout,
        k,
    )
    pairs = _find_candidate_pairs(assigned, cells_per_level, k, exact)
    if max_copies == k + 1:
        pairs = pairs.unionByName(_pair_excess_duplicates(points, search_points, k))
    return rank_neighbours(pairs, k)


def rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Rank each ``id``'s candidates by distance and keep the ``k`` nearest."""
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked = pairs.select(
        "id", rank.alias("neighbour_rank"), "neighbour_id", "distance"
    )
    return ranked.filter(col("neighbour_rank") <= k)


def _assign_cells(
    points: DataFrame, num_points: int, cell_size: int, fanout: int, k: int
) -> tuple[DataFrame, list[int]]:
    """Assign each point a ``cell`` path such as ``0/17/3``, and return the points and the cell count per level."""
    assigned = points
    largest_cell_size = num_points
    cells_per_level = [1]
    cell_sizes = broadcast(
        create_local_dataframe(
            points.sparkSession, [(_ROOT_CELL, num_points)], "cell string, size bigint"
        )
    )
    split_kernel = partial(
        cell_kernels.split_cell, fanout=fanout, cell_size=cell_size, least=k + 1
    )
    # The sample only determines the splits. Its size is bounded by the number of child cells, not the number of points.
    samples_per_child = max(SAMPLES_PER_CHILD, 8 * (k + 1))
    stride = ceil(greatest(col("size") / fanout, lit(cell_size)) / samples_per_child)
    while largest_cell_size > 2 * cell_size:
        sample = assigned.join(cell_sizes, "cell").filter(
            pmod(xxhash64("id", "cell"), stride) == 0
        )
        assigned = checkpoint_dataframe(
            _apply_per_cell(
                assigned,
                cell_sizes,
                sample,
                split_kernel,
                f"{_POINTS_SCHEMA}, cell string",
            )
        )
        largest_cell_size, num_cells = (
            assigned.groupBy("cell").count().agg(F.max("count"), count("*")).first()
        )
        cell_sizes = _count_rows_per_cell(assigned, num_cells)
        cells_per_level.append(num_cells)
    return assigned, cells_per_level


def _find_candidate_pairs(
    points: DataFrame, cells_per_level: Sequence[int], k: int, exact: bool
) -> DataFrame:
    """Return the candidate pairs for each point's ``k`` nearest neighbours."""
    queries = (
        _explode_probe_cells(points, cells_per_level, k, exact)
        if len(cells_per_level) > 1
        else points
    )
    knn_kernel = partial(cell_kernels.nearest_in_cell, k=k)
    return _apply_per_cell(
        queries,
        _count_rows_per_cell(queries, cells_per_level[-1]),
        points,
        knn_kernel,
        _PAIRS_SCHEMA,
    )


def _explode_probe_cells(
    points: DataFrame, cells_per_level: Sequence[int], k: int, exact: bool
) -> DataFrame:
    """Emit each point, with a packed vector, for its home ``cell`` and for others that may hold a nearer neighbour."""
    boxes = checkpoint_dataframe(
        _compute_bounding_boxes(points, depth=len(cells_per_level) - 1)
    )
    by_cell = _repartition_and_group(points, points.count(), "cell")
    query_columns = ["id", "vector", "home", "radius"]
    with_radii = by_cell.applyInArrow(
        lambda cell: cell_kernels.compute_knn_radii(cell, k=k), _QUERIES_SCHEMA
    )
    queries = with_radii.withColumn("cell", substring_index("home", "/", 1))
    cell_sizes = _count_rows_per_cell(
        points.withColumn("cell", substring_index("cell", "/", 1)), cells=1
    )
    for num_parents, num_cells in pairwise(cells_per_level):
        num_probes = num_cells if exact else math.ceil(2.6 * num_cells**0.3)
        probe_kernel = partial(cell_kernels.reach_cells, probes=num_probes)
        candidates = _apply_per_cell(
            queries,
            cell_sizes,
            boxes,
            probe_kernel,
            f"{_QUERIES_SCHEMA}, cells array<string>, costs array<float>",
        )
        if num_parents > 1 and num_probes < num_cells:
            # Merge each point's candidate lists and truncate them to the probe limit before exploding.
            ranked_cells = sort_array(
                flatten(collect_list(arrays_zip("costs", "cells")))
            )
            candidates = _repartition_and_group(
                candidates, _sum_cell_sizes(cell_sizes), *query_columns
            ).agg(F.slice(ranked_cells["cells"], 1, num_probes).alias("cells"))
        queries = checkpoint_dataframe(candidates.drop("costs")).select(
            *query_columns, explode("cells").alias("cell")
        )
        cell_sizes = _count_rows_per_cell(queries, num_cells)
    radius = when(col("cell") == col("home"), math.inf).otherwise(col("radius"))
    return queries.select(*points.columns, radius.alias("radius"))


def _compute_bounding_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Compute each non-root cell's bounds (``low``, ``high``) and ``centre``, keyed by parent ``cell`` and ``child``."""
    vector = array_to_vector("vector")
    leaves = points.groupBy("cell").agg(
        Summarizer.metrics("min", "max", "mean").summary(vector).alias("box")
    )
    paths = leaves.withColumn(
        "level", explode(sequence(lit(1), lit(depth)))
    ).selectExpr(
        "substring_index(cell, '/', level) AS cell",
        "substring_index(cell, '/', level + 1) AS child",
        "box",
    )
    return paths.groupBy("cell", "child").agg(
        vector_to_array(Summarizer.min(col("box.min"))).alias("low"),
        vector_to_array(Summarizer.max(col("box.max"))).alias("high"),
        vector_to_array(Summarizer.mean(col("box.mean"))).alias("centre"),
    )


def _pair_excess_duplicates(
    points: DataFrame, search_points: DataFrame, k: int
) -> DataFrame:
    excess_duplicates = points.join(search_points, "id", "left_anti")
    first_copies = search_points.filter(col("copy_no") <= k).select(
        "vector", col("id").alias("neighbour_id")
    )
    pairs = salted_join(excess_duplicates, first_copies, ["vector"], spread_by=["id"])
    return pairs.select("id", "neighbour_id", lit(0.0).alias("distance"))


def _apply_per_cell(
    df: DataFrame,
    cell_sizes: DataFrame,
    context: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on each cell's rows in ``df`` together with that cell's ``context``, which must be bounded in size.

    Large cells, according to ``cell_sizes``, are split into shards, and the context is replicated to each shard.
    """
    shard_counts = cell_sizes.select(
        "cell", ceil(col("size") / ROWS_PER_SHARD).alias("shards")
    )
    sharded = df.join(shard_counts, "cell").withColumn(
        "shard", pmod(xxhash64("id"), "shards")
    )
    replicated = context.join(shard_counts, "cell").withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    # Both sides may derive from the same DataFrame, so re-alias their columns to avoid ambiguity in the cogroup.
    sides = (side.toDF(*side.columns).drop("shards") for side in (sharded, replicated))
    num_rows = _sum_cell_sizes(cell_sizes)
    left, right = (
        _repartition_and_group(side, num_rows, "cell", "shard") for side in sides
    )
    return left.cogroup(right).applyInArrow(
        lambda shard, cell_context: kernel(shard, cell_context), schema
    )


def _count_rows_per_cell(df: DataFrame, cells: int) -> DataFrame:
    cell_sizes = df.groupBy("cell").agg(count("*").alias("size"))
    return broadcast(cell_sizes) if cells <= MAX_BROADCAST_CELLS else cell_sizes


def _sum_cell_sizes(cell_sizes: DataFrame) -> int:
    return cell_sizes.agg(F.sum("size")).first()[0] or 0


def _repartition_and_group(df: DataFrame, num_rows: int, *keys: str) -> GroupedData:
    """Group by ``keys`` over enough partitions for ``num_rows``. The work is CPU-heavy, so they must not be coalesced."""
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(num_rows / ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)
