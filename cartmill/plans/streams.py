"""Streaming jobs that read the input tables as file streams and stop once all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.datasets import ORDER_ITEMS, ORDERS, PAYMENTS, SESSIONS
from cartmill.plans.loads import LoadSandbox
from cartmill.plans.models import save_purchase_model
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake
from cartmill.streaming import files, sales, visits


def stream_csv_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into a copy of the stored order items and return the inserted rows."""
    sandbox = LoadSandbox(spark, data_dir)
    sandbox.copy(ORDER_ITEMS)
    file_events = sandbox.folder.stream("csv_files")
    lines = sandbox.folder.read("csv_lines")
    return files.ingest_file_stream(
        sandbox.lake, ORDER_ITEMS, file_events, lines
    ).inserted()


def stream_session_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of visits, returning each distinct visit with its minimum id and duplicate count."""
    return visits.track_duplicate_visits(
        Lake.scratch(spark), TableFolder(spark, data_dir).stream(SESSIONS.stored_table)
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales fact rows from a stream of order items and a stream of orders."""
    folder = TableFolder(spark, data_dir)
    items = folder.stream(ORDER_ITEMS.stored_table)
    orders = folder.stream(ORDERS.stored_table)
    return sales.build_fact_sales(
        Lake.scratch(spark), items, orders, folder.stored(PAYMENTS)
    )


def stream_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly order counts and revenue from a stream of order items."""
    folder = TableFolder(spark, data_dir)
    items = folder.stream(ORDER_ITEMS.stored_table)
    return sales.track_orders_by_month(
        Lake.scratch(spark), items, folder.stored(ORDERS), folder.stored(PAYMENTS)
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request in a stream with the saved model."""
    requests = TableFolder(spark, data_dir).stream("score_requests")
    return visits.score_request_stream(
        Lake.scratch(spark), requests, save_purchase_model(spark, data_dir)
    )
