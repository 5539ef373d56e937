from __future__ import annotations

import math

import numpy as np
import pytest

from cartmill.llm import queries
from cartmill.llm.expected import NEAREST_BY_INNER_PRODUCT_SQL
from cartmill.llm.threshold_search import (
    MAX_BLOCK_COMPONENTS,
    NO_ROW,
    SortedLists,
    choose_block_rows,
    top_k_inner_product,
)
from cartmill.runtime import create_local_dataframe
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    run_embedding_sql,
    with_conflicting_columns,
)
from tests.support.checks import collect_tuples


def test_search_matches_sql_on_sample_data(spark, sample_dir):
    result_df = queries.nearest_by_inner_product(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(collect_tuples(result_df)) == run_embedding_sql(
        NEAREST_BY_INNER_PRODUCT_SQL, f"{sample_dir}/embeddings.parquet"
    )


def test_multi_block_search_matches_sql_with_ties_and_edge_case_vectors(spark):
    rows = list(
        enumerate((np.random.default_rng(0).integers(-2, 3, (3000, 3)) * 0.3).tolist())
    )
    edge_cases = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [0.0, 0.0, 0.0],
        [-1e-9, 900.0, 0.0],
    ]
    vectors = create_local_dataframe(
        spark,
        rows + [(-100 * (i + 1), vector) for i, vector in enumerate(edge_cases)],
        EMBEDDINGS_SCHEMA,
    )
    input_df = with_conflicting_columns(vectors, "score", "vector", "hash")
    result_df = top_k_inner_product(
        input_df.filter("vec_id % 100 = 0"), input_df, block_rows=16
    )
    assert sorted(collect_tuples(result_df)) == run_embedding_sql(
        NEAREST_BY_INNER_PRODUCT_SQL, vectors.toArrow()
    )


def test_handles_duplicates_short_vectors_and_fewer_rows_than_k(spark):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, [2.0, 2.0, 7.0]),
    ]
    vectors = create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = top_k_inner_product(vectors.filter("vec_id = 1"), vectors, scale=1)
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 4, 4),
        (1, 2, 2, 3),
        (1, 3, 2, 3),
        (1, 4, 3, 0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    one_row_df = create_local_dataframe(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    empty_df = create_local_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    assert (
        top_k_inner_product(one_row_df, empty_df).collect()
        == top_k_inner_product(empty_df, one_row_df).collect()
        == []
    )
    assert top_k_inner_product(one_row_df, one_row_df).collect() == []


def test_threshold_terminates_search_early():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (20_000, 3))
    ids = rng.permutation(20_000)
    query_vectors = np.array([[3, -2, 1], [0, 0, 5], [-1, -1, 0]])
    top_indices, _, scan_counts = SortedLists(vectors, ids).search(
        query_vectors, 10, own_ids=np.full(3, -1)
    )
    assert top_indices.tolist() == [
        np.lexsort((ids, -(vectors @ query)))[:10].tolist() for query in query_vectors
    ]
    assert scan_counts.max() < len(vectors) / 3


def test_batched_queries_terminate_independently():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (5000, 2))
    _, _, scan_counts = SortedLists(vectors, np.arange(5000)).search(
        np.array([[1, 0], [0, 0]]), 10, np.full(2, -1)
    )
    assert scan_counts[0] < 100 and scan_counts[1] == 5000


@pytest.mark.parametrize(
    ("low", "high"), [(0, 1), (-1, 2), (-1000, 1000), (2**28, 2**28 + 3)]
)
@pytest.mark.parametrize("n_rows", [1, 7, 600])
def test_batched_queries_match_brute_force(n_rows, low, high):
    """The last range produces scores that are indistinguishable in double precision."""
    rng = np.random.default_rng(n_rows)
    vectors = rng.integers(low, high, (n_rows, 5))
    ids = rng.permutation(n_rows)
    top_indices, scores, _ = SortedLists(vectors, ids).search(vectors, 10, ids)
    for query_index, query in enumerate(vectors):
        expected = [
            row for row in np.lexsort((ids, -(vectors @ query))) if row != query_index
        ][:10]
        assert top_indices[query_index].tolist() == expected + [NO_ROW] * (
            10 - len(expected)
        )
        assert (
            scores[query_index, : len(expected)].tolist()
            == (vectors[expected] @ query).tolist()
        )


def test_block_size_scales_with_workload_up_to_memory_limit():
    assert [
        choose_block_rows(n_pairs, 64, 100) for n_pairs in (0, 10**10, 10**18)
    ] == [4096, 10_000, 65_536]
    assert choose_block_rows(10**18, 4096, 100) * 4096 == MAX_BLOCK_COMPONENTS


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        SortedLists(np.array([[2**40]]), np.array([1])).search(
            np.array([[2**40]]), 1, own_ids=np.array([0])
        )
