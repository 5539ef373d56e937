"""Detect near-duplicate documents with SimHash, pruning candidates by the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints into a ring of m segments. If they differ in at most d bits, there is a starting segment from
which every chain of l consecutive segments differs in at most l * d / m bits. Short chains, whose budget is below one
bit, must match exactly and form the bucket key. Longer chains prune a bucket's candidates before the full Hamming
distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    size,
)
from xxhash import xxh64_intdigest

from cartmill.llm.batches import ragged_indices, slice_by_size
from cartmill.llm.components import add_component_min_label, union_links
from cartmill.llm.expressions import null_to_empty
from cartmill.llm.lookups import join_lookup, select_rows_by_key, row_key
from cartmill.runtime import checkpoint_dataframe

HASH_SEED = 42
BUCKET_LIMIT = 1024

_VOTE_BATCH_SIZE = 2**16 - 1
_BIT_MASKS = np.left_shift(1, np.arange(64, dtype=np.int64))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words hashes to 0.
    """

    def compute_fingerprint(raw: bytes) -> int:
        words = raw.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(votes > len(hashes) // 2).view(np.int64).item()

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([compute_fingerprint(raw.as_py()) for raw in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, and grouping is transitive. Null and blank texts
    have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with null ids are linked too,
    but ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    gives an empty result.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, bucket_limit
    )
    joined = join_lookup(fingerprints, representatives, ["fingerprint"], ["row_key"])
    return joined.select(
        "row_key.doc_id",
        "fingerprint",
        coalesce("leader", "row_key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_components`` group, choosing the smallest id and keeping all columns."""
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance, bucket_limit
    )
    joined = join_lookup(fingerprints, representatives, ["fingerprint"], ["row_key"])
    representative_rows = joined.filter(coalesce("leader", "row_key") == col("row_key"))
    return select_rows_by_key(
        docs,
        fingerprints,
        representative_rows.groupBy("row_key").agg(count("*").alias("n_rows")),
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and, for multi-row groups, a lookup from fingerprint to representative row key."""
    fingerprints = checkpoint_dataframe(
        docs.select(
            row_key(),
            simhash(null_to_empty("text"), shingle_words).alias("fingerprint"),
        )
    )
    by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = checkpoint_dataframe(
        by_fingerprint.agg(F.min("row_key").alias("label"), count("*").alias("n_rows"))
    )
    labelled = add_component_min_label(
        nodes, find_hamming_links(nodes.select("node"), max_distance, bucket_limit)
    )
    duplicate_nodes = labelled.filter(
        (col("n_rows") > 1) | (col("smallest") != col("label"))
    )
    return fingerprints, duplicate_nodes.select("node", "smallest").toDF(
        "fingerprint", "leader"
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same connected components as all pairs within ``max_distance``.

    The input ``node`` column holds distinct fingerprints. Members of a bucket share its key bits, so their remaining
    bits form a ring of their own. Buckets larger than ``bucket_limit`` are split recursively by that ring's keys. No
    pair is missed and no task processes an oversized bucket.
    """
    ring = SegmentRing(max_distance)
    # A bucket with fewer free bits than segments cannot be split, but it also has fewer than 2**segments members.
    bucket_limit = max(bucket_limit, 2**ring.segments)
    bucket_cols = ["start", "mask", "key"]
    members = fingerprints.select(
        "node", posexplode(_long_array_literal(ring.key_masks())).alias("start", "mask")
    )
    small_buckets = []
    while True:
        members = members.withColumn("key", col("node").bitwiseAND(col("mask")))
        oversized_buckets = checkpoint_dataframe(
            members.groupBy(*bucket_cols).count().filter(col("count") > bucket_limit)
        )
        counts_by_mask = dict(oversized_buckets.groupBy("mask").count().collect())
        if not counts_by_mask:
            break
        members = join_lookup(
            members,
            oversized_buckets,
            bucket_cols,
            ["node"],
            sum(counts_by_mask.values()),
        )
        small_buckets.append(members.filter(col("count").isNull()).drop("count"))
        refined_masks = map_from_arrays(
            _long_array_literal(list(counts_by_mask)),
            array(
                *(_long_array_literal(ring.key_masks(mask)) for mask in counts_by_mask)
            ),
        )
        members = members.dropna(subset="count").select(
            "node", "start", explode(refined_masks[col("mask")]).alias("mask")
        )
        members = checkpoint_dataframe(members.distinct())
    buckets = (
        reduce(DataFrame.unionByName, small_buckets, members)
        .groupBy(*bucket_cols)
        .agg(collect_list("node").alias("nodes"))
    )
    return (
        buckets.filter(size("nodes") > 1)
        .select("start", "nodes")
        .mapInArrow(ring.link, "node long, other long")
    )


def _long_array_literal(values: list[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


@dataclass(frozen=True)
class SegmentRing:
    """A ring of fingerprint segments, with a Hamming distance budget for each chain length."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 7:
            raise ValueError(
                "max_distance must be from 0 to 7; beyond that, 64 bits give keys too short to search by."
            )

    @property
    def segments(self) -> int:
        """The minimum number of segments for which a chain of two must match exactly."""
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def chain_masks(self, fixed_mask: int = 0) -> list[list[int]]:
        """Return bitmasks for chains of 1, 2, ... segments from each start, using only bits outside ``fixed_mask``."""
        segment_masks = [
            int(segment.sum())
            for segment in np.array_split(
                _BIT_MASKS[_BIT_MASKS & fixed_mask == 0], self.segments
            )
        ]
        return [
            list(accumulate(segment_masks[start:] + segment_masks[:start]))
            for start in range(self.segments)
        ]

    def key_masks(self, fixed_mask: int = 0) -> list[int]:
        """Return the bucket key masks. Near-duplicates that match on ``fixed_mask`` also match on at least one."""
        return [
            fixed_mask | chains[self.budgets.count(0) - 1]
            for chains in self.chain_masks(fixed_mask)
        ]

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["nodes"].value_lengths(), 50_000):
                yield self._forest(
                    batch["start"][row_slice].to_numpy(), batch["nodes"][row_slice]
                )

    def _forest(self, starts: np.ndarray, buckets: pa.ListArray) -> pa.RecordBatch:
        """Build a union-find forest by comparing bucket members at offsets 1, 2, ..., vectorized over all buckets."""
        fingerprints = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_idx, position = ragged_indices(sizes)
        start = starts[bucket_idx]
        n_following = sizes[bucket_idx] - position - 1
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        bits = fingerprints.view(np.uint64)
        chains = np.array(self.chain_masks()).view(np.uint64)
        root = np.arange(len(nodes))
        active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max()):
            active = active[n_following[active] >= offset]
            left = active
            diff_bits = bits[active] ^ bits[active + offset]
            for chain_idx, budget in enumerate(self.budgets[:-1]):
                if budget:
                    within_budget = (
                        np.bitwise_count(diff_bits & chains[start[left], chain_idx])
                        <= budget
                    )
                    left = left[within_budget]
                    diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= self.max_distance]
            root = union_links(root, node_idx[left], node_idx[left + offset])
        is_non_root = root != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[root[is_non_root]]}
        )
