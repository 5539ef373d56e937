"""Sandboxed loads of incoming API pages and CSV files into copies of the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartmill.datasets import (
    COMMERCE_DATASETS,
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    USERS,
    Dataset,
)
from cartmill.ingest import audits
from cartmill.ingest.api import (
    get_api_timestamp_formats,
    ingest_append,
    ingest_by_content,
)
from cartmill.ingest.files import ingest_files
from cartmill.ingest.policies import KeyDedupPolicy, StrictArrivalDedupPolicy
from cartmill.ingest.tables import LoadTables
from cartmill.operators.constraints import check_constraints
from cartmill.operators.dedup import keep_first_per_key
from cartmill.runtime import run_concurrently
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake


class LoadSandbox:
    """A scratch lake for loading a directory's incoming data into copies of its stored tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = TableFolder(spark, data_dir)
        self.lake = Lake.scratch(spark)

    def copy(self, dataset: Dataset) -> LoadTables:
        return LoadTables(self.lake, dataset).adopt(self.folder.stored(dataset))

    def load_api(self, dataset: Dataset) -> LoadTables:
        tables = self.copy(dataset)
        ingest_append(tables, self.folder.read("api_pages"))
        return tables

    def load_api_by_content(
        self, dataset: Dataset, trim_times: bool = False
    ) -> LoadTables:
        tables = self.copy(dataset)
        ingest_by_content(
            tables,
            self.folder.read("api_pages"),
            get_api_timestamp_formats(dataset, trim_times),
        )
        return tables

    def load_csv(
        self, dataset: Dataset, policy: KeyDedupPolicy | None = None
    ) -> LoadTables:
        tables = self.copy(dataset)
        ingest_files(
            tables, self.folder.read("csv_files"), self.folder.read("csv_lines"), policy
        )
        return tables

    def load_each(
        self,
        load_fn: Callable[[Dataset], LoadTables],
        datasets: Sequence[Dataset] = COMMERCE_DATASETS,
    ) -> dict[Dataset, LoadTables]:
        """Run ``load_fn`` for each dataset concurrently."""
        results = run_concurrently(
            self.lake.spark, [partial(load_fn, dataset) for dataset in datasets]
        )
        return dict(zip(datasets, results, strict=True))


def _union_load_reports(tables_by_dataset: Mapping[Dataset, LoadTables]) -> DataFrame:
    return reduce(
        DataFrame.union, [tables.load_report() for tables in tables_by_dataset.values()]
    )


def _run_api_load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return (
        LoadSandbox(spark, data_dir)
        .load_api(dataset)
        .inserted()
        .select(dataset.columns)
    )


def api_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, ORDERS)


def api_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, ORDER_ITEMS)


def api_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, PAYMENTS)


def api_load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, FEEDBACK)


def api_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, PRODUCTS)


def api_load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, SELLERS)


def api_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted from accepted API fetches."""
    return _run_api_load(spark, data_dir, USERS)


def api_load_all(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = COMMERCE_DATASETS
) -> DataFrame:
    """Load the API fetches for ``datasets`` and return the status and row counts of each fetch."""
    sandbox = LoadSandbox(spark, data_dir)
    return _union_load_reports(sandbox.load_each(sandbox.load_api, datasets)).select(
        "dataset",
        col("delivered_at").alias("fetched_at"),
        "status",
        col("records").alias("objects"),
        col("inserted").alias("rows_added"),
    )


def api_dedup_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted or archived by a load that deduplicates on content hash."""
    return (
        LoadSandbox(spark, data_dir)
        .load_api_by_content(ORDERS)
        .inserted_and_archived()
        .drop("event_id")
    )


def api_dedup_load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews inserted or archived by a content-hash load. Padded timestamps are trimmed."""
    tables = LoadSandbox(spark, data_dir).load_api_by_content(FEEDBACK, trim_times=True)
    return tables.inserted_and_archived().drop("event_id")


def api_ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new version of an existing order that the content-hash load ignores because it is insert-only."""
    dropped = (
        LoadSandbox(spark, data_dir)
        .load_api_by_content(ORDERS)
        .dropped()
        .drop("event_id")
    )
    return keep_first_per_key(dropped, ["md5_hash"], ["dv_load_timestamp"])


def api_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched records that violate a key or length constraint, without loading any data."""
    folder = TableFolder(spark, data_dir)
    return audits.find_constraint_violations(folder.read("api_pages"), folder.stored)


def csv_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(ORDERS).inserted()


def csv_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(ORDER_ITEMS).inserted()


def csv_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(PAYMENTS).inserted()


def csv_load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(FEEDBACK).inserted()


def csv_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(PRODUCTS).inserted()


def csv_load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(SELLERS).inserted()


def csv_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted from CSV files, with lineage columns."""
    return LoadSandbox(spark, data_dir).load_csv(USERS).inserted()


def csv_load_all(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = COMMERCE_DATASETS
) -> DataFrame:
    """Load the CSV files for ``datasets`` and return the status and row counts of each file."""
    sandbox = LoadSandbox(spark, data_dir)
    report = _union_load_reports(sandbox.load_each(sandbox.load_csv, datasets))
    return report.select(
        "file_id", "dataset", "event_id", "status", "records", "inserted", "archived"
    )


def csv_load_feedback_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews inserted by a strict CSV load: ids are trimmed, scores must parse and every arrival is processed."""
    return (
        LoadSandbox(spark, data_dir)
        .load_csv(FEEDBACK, StrictArrivalDedupPolicy(FEEDBACK))
        .inserted()
    )


def csv_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits inserted from CSV files and the within-file duplicates that were archived."""
    return LoadSandbox(spark, data_dir).load_csv(SESSIONS).inserted_and_archived()


def csv_archived_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items from CSV files that were archived because of a duplicate key."""
    return LoadSandbox(spark, data_dir).load_csv(ORDER_ITEMS).archived()


def csv_typing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV values that are missing, blank, too long, unparseable or valid, per dataset and column."""
    folder = TableFolder(spark, data_dir)
    return audits.audit_column_types(folder.read("csv_files"), folder.read("csv_lines"))


def stored_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored rows that violate the declared key constraints and limits, per commerce dataset."""
    read_stored = TableFolder(spark, data_dir).stored
    reports = [
        check_constraints(read_stored(dataset), dataset).select(
            lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in COMMERCE_DATASETS
    ]
    return reduce(DataFrame.union, reports)
