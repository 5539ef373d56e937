"""Compare every load job with its row-by-row Python reference implementation."""

from __future__ import annotations

import pytest

from cartmill.datasets import COMMERCE_DATASETS, FEEDBACK, ORDER_ITEMS, ORDERS
from cartmill.plans import loads, streams
from tests.support import one_by_one as slow
from tests.support.checks import assert_same_rows, read_rows, run_jobs


def _make_inserted_rows_oracle(load_fn, dataset):
    return lambda folder: load_fn(folder, dataset).final


def _make_load_report_oracle(load_fn):
    return lambda folder: [
        entry
        for dataset in COMMERCE_DATASETS
        for entry in load_fn(folder, dataset).report
    ]


EXPECTED = {
    **{
        getattr(loads, f"api_load_{dataset.name}"): _make_inserted_rows_oracle(
            slow.load_api, dataset
        )
        for dataset in COMMERCE_DATASETS
    },
    **{
        getattr(loads, f"csv_load_{dataset.name}"): _make_inserted_rows_oracle(
            slow.load_csv, dataset
        )
        for dataset in COMMERCE_DATASETS
    },
    loads.api_load_all: _make_load_report_oracle(slow.load_api),
    loads.csv_load_all: _make_load_report_oracle(slow.load_csv),
    loads.api_dedup_load_orders: lambda folder: slow.load_api_by_content(
        folder, ORDERS
    ).with_destinations(),
    loads.api_dedup_load_feedback: lambda folder: slow.load_api_by_content(
        folder, FEEDBACK
    ).with_destinations(),
    loads.api_ignored_order_changes: lambda folder: slow.load_api_by_content(
        folder, ORDERS
    ).dropped,
    loads.csv_archived_order_items: lambda folder: slow.load_csv(
        folder, ORDER_ITEMS
    ).archive,
    loads.api_constraint_violations: slow.constraint_violations,
    loads.csv_load_feedback_strict: lambda folder: slow.load_strict_feedback(
        folder
    ).final,
    loads.csv_load_sessions: lambda folder: slow.load_sessions(
        folder
    ).with_destinations(),
    loads.csv_typing_audit: slow.typing_audit,
    streams.stream_session_dedup: lambda folder: slow.count_duplicate_visits(
        read_rows(folder, "web_sessions")
    ),
}
EXPECTED[streams.stream_csv_order_items] = EXPECTED[loads.csv_load_order_items]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_jobs(spark, data_dir, EXPECTED)


@pytest.mark.parametrize("job", EXPECTED)
def test_load_matches_python_reference(job, results, data_dir):
    expected = EXPECTED[job](data_dir)
    assert expected
    assert_same_rows(results[job].result(), expected)
