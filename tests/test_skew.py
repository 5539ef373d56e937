"""Test that shuffles stay balanced across tasks in every stage when one hot key holds a third of all rows."""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

import pytest

from cartmill.plans import loads, models, profiles, reports, streams
from tests.support.made_up import TIMES, write_folder
from tests.support.task_metrics import find_skewed_stages

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    rng = Random(6)
    row_ids = range(ROWS)
    timestamp = datetime(2024, 1, 1)

    def sample_key() -> str:
        return "0" if rng.random() < 1 / 3 else str(rng.randrange(ROWS))

    return write_folder(
        tmp_path_factory.mktemp("skewed"),
        shop_users=[(sample_key(), None, None, f"state {i % 5}") for i in row_ids],
        shop_sellers=[(sample_key(), None, None, "state") for _ in row_ids],
        shop_products=[(str(i), f"category {i % 50}") for i in row_ids],
        shop_orders=[(str(i), sample_key(), None, *TIMES[:5]) for i in row_ids],
        order_items=[
            (sample_key(), 10 * i, sample_key(), sample_key(), None, 1.0, 1.0)
            for i in row_ids
        ],
        order_payments=[
            (sample_key(), i + 2) if i % 2 else (str(i), 1) for i in row_ids
        ],
        order_feedback=[(sample_key(), sample_key(), i % 5) for i in row_ids],
        web_sessions=[
            {"session_id": i, "pagevalues": float(sample_key()), "revenue": "FALSE"}
            for i in row_ids
        ],
        csv_files=[(1, "order_items", "a.csv", timestamp, "order_id")],
        csv_lines=[(i, 1, sample_key().encode()) for i in row_ids],
        api_pages=[
            (i, "orders", timestamp, json.dumps([{"order_id": sample_key()}]))
            for i in row_ids
        ],
        score_requests=[(int(sample_key()), timestamp, "{}") for _ in row_ids],
    )


def test_detects_skew_in_naive_join(spark, skewed_dir):
    items, orders = (
        spark.read.parquet(f"{skewed_dir}/{name}.parquet")
        for name in ("order_items", "shop_orders")
    )
    assert find_skewed_stages(spark, items.join(orders, "order_id").count, ROWS)


@pytest.mark.parametrize(
    "job",
    [
        loads.api_load_orders,
        loads.api_dedup_load_orders,
        loads.api_constraint_violations,
        loads.csv_load_order_items,
        loads.csv_typing_audit,
        reports.v_purchases_by_state,
        reports.v_routes_delay,
        reports.v_delay_feedback_corr,
        reports.approx_routes_traffic,
        reports.category_sales_by_quarter,
        reports.warehouse_loss_report,
        reports.revenue_reconciliation,
        profiles.describe_sessions,
        profiles.correlation_matrix,
        models.stratified_split,
        models.encode_requests,
        streams.stream_fact_sales,
        streams.stream_orders_by_month,
        streams.stream_session_dedup,
    ],
)
def test_job_avoids_skew_on_hot_key(spark, skewed_dir, job):
    assert not find_skewed_stages(spark, lambda: job(spark, skewed_dir).toArrow(), ROWS)
