"""Test profiles that have no SQL reference result, and profiles of tiny, empty or badly scaled tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from cartmill.plans import models, profiles
from cartmill.profiling.numeric import NumericProfile
from cartmill.profiling.pairs import correlation_matrix
from cartmill.profiling.visits import PROFILE_NAMESPACE, write_profile
from cartmill.runtime import create_local_dataframe
from cartmill.sources.folder import TableFolder
from tests.support.checks import read_rows, collect_dicts, collect_tuples


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    visits = read_rows(data_dir, "web_sessions")
    quartiles = profiles.approx_session_quartiles(spark, data_dir).collect()
    assert len(quartiles) == 30
    for column, quartile, count, value in quartiles:
        values = sorted(visit[column] for visit in visits if visit[column] is not None)
        assert count == len(values)
        assert value in (values or [None])
        if values:
            tol = 0.001 * count + 1
            assert (
                bisect_left(values, value) + 1 - tol
                <= count * quartile / 4
                <= bisect_right(values, value) + tol
            )


def test_box_stats_and_outliers_match_hand_computed_values(spark):
    df = create_local_dataframe(
        spark,
        [(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0), (None, 9.0)],
        "even int, spike double",
    )
    profile = NumericProfile(df, df.columns)
    assert sorted(collect_tuples(profile.box_stats())) == [
        ("even", 1.75, 2.5, 3.25, 1, 4),
        ("spike", 0, 0, 0, 0, 0),
    ]
    assert sorted(collect_tuples(profile.tukey_outliers())) == [
        ("even", -0.5, 5.5, 0, 0),
        ("spike", 0, 0, 1, 20),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1e9 + i, -2.0 * i, 0.1) for i in range(30)] + [
        (1e18, None, None),
        (None, None, 5.0),
    ]
    matrix = correlation_matrix(
        create_local_dataframe(spark, rows, "a double, b double, c double").repartition(
            7
        ),
        list("abc"),
    )
    actual = {
        row.column_a + row.column_b: (row.pairs, row.corr) for row in matrix.collect()
    }
    assert (actual["ab"], actual["ba"], actual["ac"], actual["cc"]) == (
        (30, -1),
        (30, -1),
        (30, None),
        (31, 1),
    )


def test_empty_table_profile_lists_all_columns(lake, empty_dir):
    summary = write_profile(
        lake, TableFolder(lake.spark, empty_dir).read("web_sessions")
    )
    assert {
        (row.missing, row.distinct_values, row.closest_column)
        for row in summary.collect()
    } == {(0, 0, None)}

    row_counts = {
        "overview": 18,
        "summary": 18,
        "correlations": 100,
        "box_stats": 8,
        "outliers": 8,
    }
    row_counts |= dict.fromkeys(
        [
            "class_balance",
            "category_frequencies",
            "densities",
            "histograms",
            "pair_counts",
        ],
        0,
    )
    for name, expected_count in (row_counts | {"model_input": 0}).items():
        rows = collect_dicts(
            lake.spark.table(f"{lake.namespace(PROFILE_NAMESPACE)}.{name}").drop(
                "column_no"
            )
        )
        assert len(rows) == expected_count
        assert {
            repr(value)
            for row in rows
            for value in row.values()
            if not isinstance(value, str)
        } <= {"0", "None"}


@pytest.mark.parametrize(
    ("job", "size"),
    [
        (profiles.approx_session_quartiles, 30),
        (models.confusion_matrix, 4),
        (models.classification_report, 4),
        (models.stratified_split, 0),
        (models.standardize_numerics, 0),
        (models.one_hot_categories, 0),
        (models.encode_requests, 0),
        (models.smote_oversample, 0),
    ],
)
def test_visit_jobs_handle_empty_input(spark, empty_dir, job, size):
    assert len(job(spark, empty_dir).collect()) == size
