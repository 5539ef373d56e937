"""Fully rebuild the star schema.

No table is published until all are written, so a failed rebuild leaves the previous version in place.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, lit, struct

from cartmill.datasets import (
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    USERS,
)
from cartmill.operators.constraints import key_conflicts
from cartmill.runtime import run_concurrently, create_local_dataframe
from cartmill.sources.lake import Lake, VersionedTable
from cartmill.sources.paths import NewFolder
from cartmill.warehouse import lookup, star
from cartmill.warehouse.star import FACT, SCHEMAS, Source

logger = logging.getLogger(__name__)

WAREHOUSE_NAMESPACE = "dwh"
STATISTICS_NAMESPACE = "dwh_statistics"
BUSY_SELLERS = 100


class Warehouse:
    """Manages the star schema's tables in a lake."""

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self.namespace = lake.namespace(WAREHOUSE_NAMESPACE)
        lake.create_namespace(WAREHOUSE_NAMESPACE)

    def table(self, name: str) -> VersionedTable:
        """Return one of the eight tables, creating it empty if it does not exist."""
        return self.lake.table(WAREHOUSE_NAMESPACE, name, SCHEMAS[name]).create()

    def tables(self) -> dict[str, VersionedTable]:
        return {name: self.table(name) for name in SCHEMAS}

    def busy_sellers(self) -> VersionedTable:
        """Return the table of sellers with the most order lines as of the last refresh.

        Views use these hot keys to salt joins. They never affect query results.
        """
        self.lake.create_namespace(STATISTICS_NAMESPACE)
        return self.lake.table(
            STATISTICS_NAMESPACE, "busy_sellers", "sellerid string"
        ).create()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its new contents."""
        self.replace_all({name: df})
        return self.table(name).read()

    def replace_all(
        self, tables: Mapping[str, DataFrame], refresh_seller_stats: bool = True
    ) -> None:
        """Overwrite several tables concurrently, without validating their primary keys."""
        with self.new_version() as version:
            self._write(tables, version)
            self.switch_to(version, tables, refresh_seller_stats)

    def publish(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Write, audit and publish the given tables. If any has a duplicate primary key, none is published.

        Returns ``table_name``, ``row_count``, ``key_conflicts`` and ``published`` for each table.
        """
        with self.new_version() as version:
            self._write(tables, version)
            audit_results = self.audit_keys(version, tables)
            conflicts = {
                name: row.key_conflicts
                for name, row in audit_results.items()
                if row.key_conflicts
            }
            if conflicts:
                logger.warning(
                    "%s stays as it was. Rows beyond one per key: %s",
                    self.namespace,
                    conflicts,
                )
            else:
                self.switch_to(version, tables)
        return create_local_dataframe(
            self.spark,
            [(name, *row, not conflicts) for name, row in audit_results.items()],
            "table_name string, row_count bigint, key_conflicts bigint, published boolean",
        )

    def new_version(self) -> AbstractContextManager[NewFolder]:
        return self.table(FACT).new_version()

    def audit_keys(
        self, version: NewFolder, table_names: Collection[str]
    ) -> dict[str, Row]:
        """Return the ``row_count`` and ``key_conflicts`` of each table in the given version."""
        audits = (
            key_conflicts(
                self.table(name).read_version(version), star.get_primary_key(name)
            )
            for name in table_names
        )
        named_audits = [
            audit.select(lit(name), struct("*"))
            for name, audit in zip(table_names, audits, strict=True)
        ]
        return dict(reduce(DataFrame.union, named_audits).collect())

    def switch_to(
        self,
        version: NewFolder,
        table_names: Collection[str],
        refresh_seller_stats: bool = True,
    ) -> None:
        """Make a version visible to readers. It must already be written for all the given tables.

        Switching the entire star schema also refreshes ``busy_sellers``, which scans the fact table. Only the route
        views use it, so ``refresh_seller_stats`` can be disabled if this version will be replaced before they are read.
        """
        for name in table_names:
            self.table(name).switch_to(version)
        if refresh_seller_stats and set(table_names) == SCHEMAS.keys():
            line_counts = self.table(FACT).read().groupBy("sellerid").count()
            self.busy_sellers().overwrite(
                line_counts.orderBy(desc("count"), "sellerid").limit(BUSY_SELLERS)
            )

    def _write(self, tables: Mapping[str, DataFrame], version: NewFolder) -> None:
        def write_table(name: str, df: DataFrame) -> None:
            if name == FACT:
                self.table(name).write_version(
                    lookup.sort_for_data_skipping(df), version, lookup.PARQUET_OPTIONS
                )
            else:
                self.table(name).write_version(df, version)

        run_concurrently(
            self.spark, [partial(write_table, name, df) for name, df in tables.items()]
        )


def build_star_tables(source: Source) -> dict[str, DataFrame]:
    """Build all eight tables. Payment surrogate keys are assigned once, so they match between fact and dimension."""
    orders = source(ORDERS)
    payments = star.assign_payment_keys(source(PAYMENTS))
    return {
        "dim_users": star.dim_users(source(USERS)),
        "dim_sellers": star.dim_sellers(source(SELLERS)),
        "dim_products": star.dim_products(source(PRODUCTS)),
        "dim_orders": star.dim_orders(orders),
        "dim_feedback": star.dim_feedback(source(FEEDBACK)),
        "dim_time": star.dim_time(orders),
        "dim_payments": star.dim_payments(payments),
        FACT: star.fact_sales(source(ORDER_ITEMS), orders, payments),
    }


def build_warehouse(warehouse: Warehouse, source: Source) -> DataFrame:
    """Rebuild, audit and publish the entire star schema, and return the report from ``Warehouse.publish``."""
    return warehouse.publish(build_star_tables(source))
