"""Scalability tests for the oversampling and random forest helpers used in feature ranking. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import cos, create_map, lit, map_from_arrays, sin

from cartmill.ml import sparse
from cartmill.ml.smote import MinorityClass, smote
from cartmill.operators import cell_kernels
from cartmill.runtime import checkpoint_dataframe, get_shuffle_partitions


def test_smote_distributes_synthetic_rows_across_partitions(spark):
    entries = create_map(lit(0), sin("id"), lit(1), cos("id"))
    points_df = checkpoint_dataframe(
        spark.range(300).select("id", entries.alias("entries"))
    )
    synthetic_df = smote(
        MinorityClass("TRUE", points_df, width=2, size=300, shortfall=500)
    )
    partition_sizes = synthetic_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 500
    assert max(partition_sizes) < 2 * 500 / get_shuffle_partitions(spark)


def test_box_distances_with_indicator_features_match_naive_computation():
    rng = np.random.default_rng(0)
    vectors = np.hstack([rng.normal(size=(20, 2)), rng.integers(2, size=(20, 5))])
    low, high = np.sort(rng.normal(size=(2, 7, 9)), axis=0)
    expected = ((vectors[:, :, None] - vectors[:, :, None].clip(low, high)) ** 2).sum(
        axis=1
    )
    assert cell_kernels._squared_box_distances(
        vectors, np.arange(7) >= 2, low, high
    ) == pytest.approx(expected, rel=1e-12)


def test_unordered_entries_convert_to_sparse_vectors(spark):
    feature_maps = [{}, {70: 0.1 + 0.2, 3: -1e-300}, {0: 1.0}]
    rows = [(list(features), list(features.values())) for features in feature_maps]
    df = spark.createDataFrame(rows, "slots array<int>, values array<double>").coalesce(
        1
    )
    vectors = df.select(
        sparse.to_vector(map_from_arrays("slots", "values"), 71)
    ).collect()
    assert [row[0] for row in vectors] == [
        SparseVector(71, features) for features in feature_maps
    ]
