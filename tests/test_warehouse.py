"""Test publishing the star schema and its views, and the refresh jobs that update them."""

from __future__ import annotations

import re
import shutil
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from cartmill.datasets import COMMERCE_DATASETS
from cartmill.plans import refreshes, reports
from cartmill.sources import folder
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake, VersionedTable
from cartmill.warehouse import views
from cartmill.warehouse.build import Warehouse, build_warehouse, build_star_tables
from cartmill.warehouse.lookup import LOOKUP_COLUMNS, filter_by_value
from cartmill.warehouse.star import FACT
from tests.support.checks import (
    LARGE_TABLE_SETTINGS,
    get_executed_plan,
    expected_rows,
    read_rows,
    settings,
    collect_tuples,
)
from tests.support.made_up import write_folder
from tests.support.task_metrics import (
    find_skewed_stages,
    count_scanned_rows,
    capture_task_events,
)


def _make_order(order_id: str, user_id: str, *timestamps: str | None) -> tuple:
    return (
        order_id,
        user_id,
        "any",
        *(ts and datetime.fromisoformat(f"2018-{ts}") for ts in timestamps),
    )


# Synthetic shop data. The two oversized amounts never reach the fact table, so they must not fail its build.
SMALL_SHOP = {
    "shop_users": [
        ("u1", "10009", "dallas", "tx"),
        ("u1", "10001", "austin", "tx"),
        ("u2", "20002", "reno", "nv"),
    ],
    "shop_sellers": [
        ("s1", "30003", "fresno", "ca"),
        ("s1", "30003", "FRESNO", "CA"),
        ("s2", "4", "straße", "or"),
    ],
    "shop_orders": [
        _make_order(
            "o1",
            "u1",
            "01-05 10:30",
            "01-05 11:00",
            "01-07 09:00",
            "01-10 14:45",
            "01-10",
        ),
        _make_order(
            "o2",
            "u2",
            "07-01 23:59",
            "07-02 00:10",
            "07-03 08:00",
            "07-08 12:30",
            "07-12",
        ),
        _make_order("o3", "u1", "10-15 10:05", None, None, None, "10-30"),
        _make_order("o4", "u2", "04-02 08:00", None, None, "04-20 06:00", "04-18"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 40, 5),
        ("o1", 2, "p2", "s2", None, 50, 5),
        ("o2", 1, "p1", "s1", None, 70, 10),
        ("o3", 1, "p2", "s1", None, 20, 2),
        ("o9", 1, "p1", "s1", None, 1e12, 1),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 4, 100),
        ("o2", 1, "voucher", 1, 30),
        ("o2", 2, "credit_card", 2, 50),
        ("o4", 1, "debit_card", 1, 1e12),
    ],
    "order_feedback": [
        ("f1", "o1", 2),
        ("f2", "o2", 5),
        ("f3", "o4", 1),
        ("f4", "o3", None),
    ],
}

# Hand-computed expected rows, in the order each view must return them.
SMALL_SHOP_VIEWS = {
    "v_kpis": [(3, Decimal(230), 3.0, 3)],
    "v_orders_by_month": [
        ("2018-01", 1, 200),
        ("2018-07", 1, 30),
        ("2018-10", 1, None),
    ],
    "v_orders_by_season": [("Fall", 1, None), ("Summer", 1, 30), ("Winter", 1, 200)],
    "v_orders_by_hour": [(10, 2), (23, 1)],
    "v_payment_preferences": [("credit card", 2), ("voucher", 1)],
    "v_avg_installments": [(2.0,)],
    "v_avg_installments_by_type": [
        ("credit card", 3.0),
        ("debit card", 1.0),
        ("voucher", 1.0),
    ],
    "v_purchases_by_state": [("TX", 2, 200), ("NV", 1, 30)],
    "v_routes_traffic": [("CA", "TX", 2), ("CA", "NV", 1), ("OR", "TX", 1)],
    "v_routes_delay": [
        ("CA", "TX", 0.0, 1, 1),
        ("OR", "TX", 0.0, 1, 1),
        ("CA", "NV", -4.0, 0, 1),
    ],
    "v_late_orders": [(2,)],
    "v_delay_feedback_corr": [(pytest.approx(-0.998975, abs=1e-6),)],
    "v_avg_shipping_time_by_state": [("NV", 6.5, 1), ("TX", 5.17, 2)],
    "v_avg_shipping_time_by_route": [
        ("CA", "NV", 6.5, 1),
        ("CA", "TX", 5.17, 1),
        ("OR", "TX", 5.17, 1),
    ],
    "v_avg_eta_vs_actual_diff": [(-5.0, 50.33, 2, 3)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a factory that builds a source from SMALL_SHOP plus any extra rows."""

    def make_source(**extra_rows: list):
        tables = {
            name: rows + extra_rows.get(name, []) for name, rows in SMALL_SHOP.items()
        }
        return TableFolder(
            spark, write_folder(tmp_path_factory.mktemp("shop"), **tables)
        ).stored

    return make_source


@pytest.fixture(scope="module")
def published(spark, shop):
    """Register the views on an empty warehouse, then build it, so tests can verify that views reflect a rebuild."""
    warehouse = Warehouse(Lake.scratch(spark))
    views.register_views(warehouse)
    assert collect_tuples(views.read_view(warehouse, "v_kpis")) == [(0, None, None, 0)]
    build_warehouse(warehouse, shop())
    return warehouse


def _collect_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sorted(table.read().collect(), key=repr)
        for name, table in warehouse.tables().items()
    }


def _replace_fact(warehouse: Warehouse, source) -> None:
    warehouse.replace(FACT, build_star_tables(source)[FACT])


def _collect_fact_rows(source) -> list:
    return build_star_tables(source)[FACT].collect()


def test_fact_build_scans_lines_of_typical_orders_once(spark, shop):
    order_lines = [
        (f"x{i // 4}", i % 4 or None, "p1", "s1", None, 1, 1) for i in range(4000)
    ]
    source = shop(order_items=order_lines)
    assert (
        len(order_lines)
        < count_scanned_rows(spark, lambda: _collect_fact_rows(source))
        < 1.1 * len(order_lines)
    )


@pytest.mark.parametrize("step", [1, -1])
def test_fact_build_avoids_skew_on_bulk_order(spark, shop, step):
    source = shop(
        order_items=[("o4", step * i, "p1", "s1", None, 1, 1) for i in range(8000)]
    )
    assert not find_skewed_stages(
        spark,
        lambda: build_star_tables(source)[FACT].select("orderid", "price").collect(),
        8000,
    )


def test_fact_build_keeps_lines_with_null_or_duplicate_item_ids(spark, shop):
    item_ids = [None, None, 7, 7, -1, 5000, 5000, 2**31 - 1, -(2**31)]
    order_lines = [
        (order_id, item_id, None, None, None, None, None)
        for order_id in ("o3", None)
        for item_id in item_ids
    ]
    with settings(spark, LARGE_TABLE_SETTINGS):
        rows = _collect_fact_rows(shop(order_items=order_lines))
    added_keys = [
        (row.orderid, row.order_item_id) for row in rows if row.productid is None
    ]
    assert Counter(added_keys) == Counter(("o3", item_id) for item_id in item_ids)


def _count_table_scans(df: DataFrame) -> Counter:
    with settings(df.sparkSession, LARGE_TABLE_SETTINGS):
        final_plan = get_executed_plan(df).partition("Initial Plan")[0]
    return Counter(re.findall(r"FileScan parquet \S+\.(\w+)\[", final_plan))


def test_lookup_skips_most_rows_of_large_fact_table(lake):
    df = lake.spark.range(80_000).selectExpr(
        *(
            f"md5(concat('{name}', id)) AS {name}"
            for name in ("orderid", "productid", "userid", "sellerid")
        ),
        *(f"1.0 AS {name}" for name in ("price", "shippingcost", "paymentvalue")),
        "id AS paymentid",
        "int(id % 100) AS timekey",
        "1 AS order_item_id",
    )
    with settings(lake.spark, LARGE_TABLE_SETTINGS):
        fact = Warehouse(lake).replace(FACT, df)
    target_row = df.filter("paymentid = 40050").first()
    for column in LOOKUP_COLUMNS:
        matched_df = filter_by_value(fact, column, target_row[column])
        tasks = capture_task_events(lake.spark, matched_df.collect)
        assert matched_df.count() == (800 if column == "timekey" else 1)
        assert (
            0
            < sum(
                task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks
            )
            < 30_000
        )
    assert filter_by_value(fact, "orderid", None).isEmpty()


def test_views_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.v_orders_by_month(spark, sample_dir))
    assert "ReadSchema: struct<order_id:string>" in plan
    assert "ReadSchema: struct<order_id:string,order_date:timestamp_ntz>" in plan
    assert "EqualTo(payment_sequential,1)" in plan


def test_approximate_orders_per_route_are_within_tolerance(spark, data_dir):
    exact = {
        (row["origin_state"], row["dest_state"]): row["orders"]
        for row in expected_rows("v_routes_traffic", data_dir)
    }
    estimates = reports.approx_routes_traffic(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == exact.keys()
    assert sum(row.line_count for row in estimates) == len(
        expected_rows("routed_lines", data_dir)
    )
    for row in estimates:
        assert 1 <= row.approx_orders <= row.line_count
        assert row.approx_orders == pytest.approx(exact[row[:2]], rel=0.05, abs=2)


def _write_post_load_tables(load_fn, data_dir: str, output_dir) -> str:
    tables = {
        dataset.stored_table: read_rows(data_dir, dataset.stored_table)
        + load_fn(data_dir, dataset).final
        for dataset in COMMERCE_DATASETS
    }
    return write_folder(output_dir, **tables)
