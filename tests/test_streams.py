"""Test that streaming matches batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from cartmill.datasets import ORDER_ITEMS, ORDERS, PAYMENTS
from cartmill.ingest.tables import LoadTables
from cartmill.ml.training import fit_candidate, model_path
from cartmill.sources.folder import SCHEMAS, TableFolder
from cartmill.streaming import files, sales, visits
from cartmill.streaming.batches import STREAM_NAMESPACE
from tests.support import one_by_one as slow
from tests.support.checks import (
    assert_same_rows,
    expected_rows,
    read_rows,
    stop_at_write,
)
from tests.support.made_up import write_table


class FileStreamFeed:
    """A file stream source that delivers a table's rows in three Parquet files, one at a time."""

    def __init__(self, spark, folder, table: str, rows: list[dict]):
        self.folder, self.table = folder / table, table
        self.parts = [
            rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)
        ]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def arrive(self) -> None:
        write_table(
            self.folder / f"{len(self.parts)}.parquet", self.table, self.parts.pop(0)
        )


@pytest.fixture
def folder(spark, rough_dir):
    return TableFolder(spark, rough_dir)


@pytest.fixture
def feed(spark, rough_dir, tmp_path):
    return lambda table, rows=None: FileStreamFeed(
        spark, tmp_path, table, rows or read_rows(rough_dir, table)
    )


def _run_with_batch_replay(job, feeds: list[FileStreamFeed], last_table: str):
    """Run the job as each batch arrives, failing the second batch after its last write to force a replay."""
    for batch_index in range(3):
        for feed in feeds:
            feed.arrive()
        if batch_index == 1:
            with stop_at_write(last_table, after=True), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job()
        else:
            job()
    return job()


def _read_stream_output(lake, table: str):
    return lake.spark.table(f"{lake.namespace(STREAM_NAMESPACE)}.{table}")


def test_orders_are_counted_once_across_batches(lake, folder, feed):
    items_feed = feed("order_items")
    monthly_orders = _run_with_batch_replay(
        lambda: sales.track_orders_by_month(
            lake, items_feed.stream, folder.stored(ORDERS), folder.stored(PAYMENTS)
        ),
        [items_feed],
        "additions",
    )
    assert_same_rows(monthly_orders, expected_rows("v_orders_by_month", folder.path))


def test_monthly_aggregates_handle_batches_with_no_matching_orders(lake, folder, feed):
    items_feed = feed("order_items")
    empty_orders = folder.stored(ORDERS).limit(0)
    for _ in range(2):
        items_feed.arrive()
        assert sales.track_orders_by_month(
            lake, items_feed.stream, empty_orders, folder.stored(PAYMENTS)
        ).isEmpty()


def test_duplicate_visits_are_detected_across_batches(lake, folder, feed):
    visits_feed = feed("web_sessions")
    duplicates = _run_with_batch_replay(
        lambda: visits.track_duplicate_visits(lake, visits_feed.stream),
        [visits_feed],
        "visit_repeats",
    )
    for result in (duplicates, _read_stream_output(lake, "visit_repeats")):
        assert_same_rows(
            result, slow.count_duplicate_visits(read_rows(folder.path, "web_sessions"))
        )
    assert _read_stream_output(lake, "visit_repeats_log").isEmpty()


def test_file_stream_ingests_each_file_exactly_once(lake, folder, feed):
    LoadTables(lake, ORDER_ITEMS).adopt(folder.stored(ORDER_ITEMS))
    files_feed = feed("csv_files", slow.read_csv_files(folder.path, ORDER_ITEMS))
    tables = _run_with_batch_replay(
        lambda: files.ingest_file_stream(
            lake, ORDER_ITEMS, files_feed.stream, folder.read("csv_lines")
        ),
        [files_feed],
        "loadlog",
    )
    assert_same_rows(
        tables.inserted_and_archived(),
        slow.load_csv(folder.path, ORDER_ITEMS).with_destinations(),
    )
