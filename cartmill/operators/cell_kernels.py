"""NumPy kernels for the nearest-neighbour search. Each runs inside a task on one bounded group of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of queries compared at once. Limits a task's temporary arrays to a few megabytes.
_CHUNK_SIZE = 256
# Relative tolerance for floating-point distance comparisons.
_ROUNDING_TOLERANCE = 1e-9


def split_cell(
    points: pa.Table, sample: pa.Table, *, fanout: int, cell_size: int, least: int
) -> pa.Table:
    """Append each point's k-d tree leaf number to its ``cell`` path. ``least`` is the minimum leaf size.

    The tree depends only on the cell's ``sample``, so all tasks that share a cell build the same tree.
    """
    if not sample.num_rows:
        return _with_columns(
            points, cell=pc.binary_join_element_wise(points["cell"], "0", "/")
        )
    sample = sample.sort_by("id")
    # The low bits of the IDs fit exactly in a double and act as a fallback axis when no other axis can be split.
    sample_coords, point_coords = (
        np.column_stack([_to_matrix(table, "vector"), table["id"].to_numpy() % 2**50])
        for table in (sample, points)
    )
    leaf_size = max(
        cell_size * len(sample_coords) / sample["size"][0].as_py(), 2 * least
    )
    leaves = [(np.arange(len(sample_coords)), np.arange(len(point_coords)))]
    while len(leaves) < fanout and len(leaves[-1][0]) > leaf_size:
        sample_idx, point_idx = leaves.pop()
        axis, threshold = _find_best_split(sample_coords[sample_idx], least)
        sample_below = sample_coords[sample_idx, axis] <= threshold
        points_below = point_coords[point_idx, axis] <= threshold
        leaves.append((sample_idx[sample_below], point_idx[points_below]))
        leaves.append((sample_idx[~sample_below], point_idx[~points_below]))
        leaves.sort(key=lambda leaf: len(leaf[0]))

    leaf_numbers = np.empty(len(point_coords), np.int32)
    for leaf_number, (_, point_idx) in enumerate(leaves):
        leaf_numbers[point_idx] = leaf_number
    paths = pc.binary_join_element_wise(
        points["cell"], pa.array(leaf_numbers).cast(pa.string()), "/"
    )
    return _with_columns(points, cell=paths)


def compute_knn_radii(points: pa.Table, *, k: int) -> pa.Table:
    """Return each point with its cell (``home``) and the distance to its k-th nearest neighbour in it (``radius``)."""
    distances = (
        nearest_in_cell(points, points, k=k)["distance"]
        .to_numpy()
        .reshape(points.num_rows, k)
    )
    vectors = _pack_vectors(_to_matrix(points, "vector"))
    return pa.table(
        {
            "id": points["id"],
            "vector": vectors,
            "home": points["cell"],
            "radius": distances.max(axis=1),
        }
    )


def reach_cells(queries: pa.Table, boxes: pa.Table, *, probes: int) -> pa.Table:
    """Select up to ``probes`` lowest-cost ``cells`` to search for each query, along with their ``costs``.

    The cell containing the query's ``home`` ranks first. Any other cell qualifies only if its bounding box is closer
    than the query's ``radius``, and its cost is the sum of the squared distances to the box and to its centre.
    """
    vectors = _to_matrix(queries, "vector")
    squared_radii = queries["radius"].to_numpy() ** 2
    boxes = boxes.sort_by("child")
    costs = np.empty((len(vectors), boxes.num_rows), np.float32)
    low, high, centre = (
        np.ascontiguousarray(_to_matrix(boxes, name).T)
        for name in ("low", "high", "centre")
    )
    is_binary = ((vectors == 0) | (vectors == 1)).all(axis=0)
    for chunk in _chunk_slices(len(vectors)):
        box_sq_dist, centre_sq_dist = (
            _squared_box_distances(vectors[chunk], is_binary, *bounds)
            for bounds in ((low, high), (centre, centre))
        )
        costs[chunk] = np.where(
            box_sq_dist < squared_radii[chunk, None],
            box_sq_dist + centre_sq_dist,
            np.inf,
        )
    home_paths = pc.binary_join_element_wise(queries["home"], "", "/")
    for child_idx, child in enumerate(boxes["child"].to_pylist()):
        costs[pc.starts_with(home_paths, f"{child}/").to_numpy(), child_idx] = -1

    probe_idx = np.argsort(costs, axis=1, kind="stable")[:, :probes]
    costs = np.take_along_axis(costs, probe_idx, axis=1)
    in_range = costs < np.inf
    offsets = np.concatenate([[0], in_range.sum(axis=1).cumsum()]).astype(np.int32)
    cells = pa.ListArray.from_arrays(
        offsets, boxes["child"].combine_chunks().take(probe_idx[in_range])
    )
    costs = pa.ListArray.from_arrays(offsets, costs[in_range])
    query_columns = {name: queries[name] for name in ("id", "vector", "home", "radius")}
    return pa.table({**query_columns, "cells": cells, "costs": costs})


def nearest_in_cell(queries: pa.Table, points: pa.Table, *, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ``points``, excluding itself, as ``id``, ``neighbour_id`` and ``distance``.

    If a query has a ``radius``, points beyond it are dropped, as ``k`` neighbours are already known to lie within it.
    """
    points = points.sort_by("id")
    query_ids = queries["id"].to_numpy()
    point_ids = points["id"].to_numpy()
    vectors = _to_matrix(queries, "vector")
    candidates = _to_matrix(points, "vector")
    self_idx = np.searchsorted(point_ids, query_ids).clip(max=len(point_ids) - 1)

    # The nearest candidate x maximises q.x - x.x/2, which takes a single matrix product. Axes that are constant
    # across candidates do not affect the ranking, and centring preserves precision far from the origin.
    is_varying = np.ptp(candidates, axis=0) > 0
    centre = candidates.mean(axis=0)
    centred = (candidates - centre)[:, is_varying]
    query_matrix = np.column_stack(
        [(vectors - centre)[:, is_varying], np.ones(len(vectors))]
    )
    candidate_matrix = np.vstack(
        [centred.T, -np.einsum("ij,ij->i", centred, centred) / 2]
    )

    nearest = np.empty((len(vectors), k), np.int64)
    for chunk in _chunk_slices(len(vectors)):
        scores = query_matrix[chunk] @ candidate_matrix
        rows = np.arange(len(scores))
        has_self_match = point_ids[self_idx[chunk]] == query_ids[chunk]
        scores[rows[has_self_match], self_idx[chunk][has_self_match]] = -np.inf
        for rank in range(k):
            best_idx = scores.argmax(axis=1)
            nearest[chunk, rank] = np.where(
                scores[rows, best_idx] > -np.inf, best_idx, -1
            )
            scores[rows, best_idx] = -np.inf

    query_idx, ranks = np.nonzero(nearest >= 0)
    neighbour_idx = nearest[query_idx, ranks]
    diffs = vectors[query_idx] - candidates[neighbour_idx]
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    pairs = pa.table(
        {
            "id": query_ids[query_idx],
            "neighbour_id": point_ids[neighbour_idx],
            "distance": distances,
        }
    )
    if "radius" in queries.column_names:
        return pairs.filter(
            ~(
                distances
                > queries["radius"].to_numpy()[query_idx] * (1 + _ROUNDING_TOLERANCE)
            )
        )
    return pairs


def _find_best_split(rows: np.ndarray, least: int) -> tuple[int, float]:
    """Return the axis and threshold of the best-separated mean split with ``least`` or more rows on each side.

    This favours an indicator, whose two values lie far apart, over a dense numeric axis with the same spread.
    """
    vectors = rows[:, :-1]
    means = vectors.mean(axis=0)
    counts_below = (vectors <= means).sum(axis=0)
    candidate_axes = np.flatnonzero(
        np.minimum(counts_below, len(rows) - counts_below) >= least
    )
    if not len(candidate_axes):
        return -1, np.median(rows[:, -1])
    values = vectors[:, candidate_axes]
    is_below = values <= means[candidate_axes]
    fraction_below = is_below.mean(axis=0)
    dist_to_upper = np.where(is_below, np.inf, values).min(axis=0) - values
    dist_to_lower = values - np.where(is_below, values, -np.inf).max(axis=0)
    separation = np.where(
        is_below, dist_to_upper * (1 - fraction_below), dist_to_lower * fraction_below
    ).sum(axis=0)
    axis = int(candidate_axes[separation.argmax()])
    return axis, means[axis]


def _squared_box_distances(
    vectors: np.ndarray, is_binary: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each vector to each bounding box. ``low`` and ``high`` have shape (axes, boxes).

    On a binary (0/1) axis each box has only two possible distances, so one matrix product sums over all such axes.
    """
    bits = vectors[:, is_binary]
    diffs = [bit - np.clip(bit, low[is_binary], high[is_binary]) for bit in (0.0, 1.0)]
    sq_dist = np.hstack([1 - bits, bits]) @ np.vstack(diffs) ** 2
    for axis in np.flatnonzero(~is_binary):
        coords = vectors[:, axis, None]
        nearest = (
            low[axis]
            if low is high
            else np.minimum(np.maximum(coords, low[axis]), high[axis])
        )
        sq_dist += (nearest - coords) ** 2
    return sq_dist


def _chunk_slices(size: int) -> list[slice]:
    return [slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE)]


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    vectors = table[column].combine_chunks()
    if pa.types.is_binary(vectors.type):
        return _unpack_vectors(vectors)
    return vectors.flatten().to_numpy().reshape(table.num_rows, -1)


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialise each vector as its length, a bitmap of ones, a bitmap of other non-zeros, and those values as doubles."""
    is_one = vectors == 1
    is_non_binary = (vectors != 1) & (vectors != 0)
    width_bytes = np.full((len(vectors), 1), vectors.shape[1], np.int32).view(np.uint8)
    header = np.hstack(
        [width_bytes, np.packbits(np.hstack([is_one, is_non_binary]), axis=1)]
    )
    byte_mask = np.hstack(
        [np.ones(header.shape, bool), is_non_binary.repeat(8, axis=1)]
    )
    data = np.hstack([header, np.ascontiguousarray(vectors).view(np.uint8)])[byte_mask]
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_vectors(packed: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(
        packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset
    )
    data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    width = int(data[:4].view(np.int32)[0])
    header_idx = offsets[:-1, None] - offsets[0] + np.arange(4 + (2 * width + 7) // 8)
    bits = np.unpackbits(data[header_idx[:, 4:]], axis=1, count=2 * width)
    vectors = bits[:, :width].astype(float)
    vectors[bits[:, width:] > 0] = np.delete(data, header_idx.ravel()).view(float)
    return vectors


def _with_columns(points: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    # Spark validates the output schema strictly, including the nullability of list elements.
    return pa.table(
        {
            "id": points["id"],
            "vector": points["vector"].cast(pa.list_(pa.float64())),
            **columns,
        }
    )
