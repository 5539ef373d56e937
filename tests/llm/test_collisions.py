from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from cartmill.llm import queries
from cartmill.llm.collisions import (
    RandomProjections,
    find_collision_candidates,
    find_embedding_components,
)
from cartmill.llm.expected import EMBEDDING_GROUPS_SQL
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    run_embedding_sql,
    with_conflicting_columns,
)
from tests.support.checks import collect_tuples


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=-1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=-1, keepdims=True)


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    actual = sorted(collect_tuples(queries.embedding_groups(spark, sample_dir)))
    assert actual == run_embedding_sql(
        EMBEDDING_GROUPS_SQL, f"{sample_dir}/embeddings.parquet"
    )


def test_dense_cluster_chain_and_duplicates_match_reference_sql(spark, as_if_huge):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((400, 32))
    dense_cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (250, 1)), 0.975, rng
    )
    chain = [base_vectors[1]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    rows = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                dense_cluster,
                chain,
                base_vectors[:30],
                5 * base_vectors[20:40],
            ]
        )
    )
    vectors = create_local_dataframe(spark, enumerate(rows.tolist()), EMBEDDINGS_SCHEMA)
    components = find_embedding_components(
        with_conflicting_columns(vectors, "digest", "kept"),
        recall=1 - 1e-6,
        cell_rows=50,
    )
    assert sorted(collect_tuples(components)) == run_embedding_sql(
        EMBEDDING_GROUPS_SQL, vectors.toArrow()
    )


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    anchors = rng.standard_normal((3000, 64))
    rows = np.concatenate(
        [
            anchors,
            make_vectors_at_cosine(anchors[:2000], 0.95001, rng),
            make_vectors_at_cosine(anchors[2000:], 0.94999, rng),
        ]
    )
    components = find_embedding_components(
        create_local_dataframe(spark, enumerate(rows.tolist()), EMBEDDINGS_SCHEMA),
        cell_rows=400,
    )
    dropped = {
        row.vec_id: row.component_id for row in components.filter("NOT kept").collect()
    }
    assert dropped.items() <= {3000 + vec_id: vec_id for vec_id in range(2000)}.items()
    assert len(dropped) >= 0.995 * 2000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
    ]
    rows += [
        (7, []),
        (8, [1e-40, 0.0]),
        (8, [1e-40, 0.0]),
        (9, [3e38]),
        (None, [2.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(1, 8)]
    expected += [
        (8, 3, 8, True),
        (8, 3, 8, True),
        (9, 3, 8, False),
        (None, 3, 8, False),
        (None, 0, None, False),
    ]
    assert Counter(
        collect_tuples(
            find_embedding_components(
                create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
            )
        )
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        find_embedding_components(
            create_local_dataframe(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [1, 4, 7, 8])
def test_bitwise_counters_match_brute_force(count):
    rng = np.random.default_rng(count)
    query_buckets = rng.integers(0, 9, (40, 12))
    candidate_buckets = rng.integers(0, 9, (128, 12))
    bits = np.unpackbits(
        find_collision_candidates(query_buckets, candidate_buckets, 2, count).view(
            np.uint8
        ),
        axis=1,
        bitorder="little",
    )
    assert np.array_equal(
        bits[:, :128],
        (np.abs(query_buckets[:, None] - candidate_buckets) <= 2).sum(axis=2) >= count,
    )


def test_cost_per_vector_scales_sublinearly():
    million_scale, billion_scale = (
        RandomProjections.calibrated(n, 64, 0.95, 0.999, 2048, 0)
        for n in (10**6, 10**9)
    )
    assert billion_scale.dealings < 4 * million_scale.dealings
