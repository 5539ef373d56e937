"""Create, bootstrap and list the tables in a lake."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartmill.datasets import DATASETS
from cartmill.ingest.policies import default_policy
from cartmill.ingest.tables import LOAD_NAMESPACE, LoadTables
from cartmill.runtime import run_concurrently, create_local_dataframe
from cartmill.sources.lake import Lake
from cartmill.warehouse.build import WAREHOUSE_NAMESPACE, Warehouse
from cartmill.warehouse.star import Source


def ensure_tables(lake: Lake) -> list[LoadTables]:
    """Create any missing namespaces and tables, leaving existing ones unchanged, and return the load tables."""
    Warehouse(lake).tables()
    return [LoadTables(lake, dataset) for dataset in DATASETS.values()]


def bootstrap_from_existing(lake: Lake, source: Source) -> None:
    """Bootstrap a lake with rows from a legacy system, hashing them the same way as a CSV load."""

    def bootstrap_dataset(tables: LoadTables) -> None:
        policy = default_policy(tables.dataset)
        tables.adopt(
            source(tables.dataset).withColumn("md5_hash", policy.fingerprint),
            policy.hash_kind,
        )

    run_concurrently(
        lake.spark,
        [partial(bootstrap_dataset, tables) for tables in ensure_tables(lake)],
    )


def final_tables_source(lake: Lake) -> Source:
    """Return a source that reads the lake's final tables, for use by the warehouse and views."""
    return lambda dataset: LoadTables(lake, dataset).rows()


def list_tables(lake: Lake) -> DataFrame:
    """List the load and warehouse tables registered in the catalog, with their row and column counts."""
    spark = lake.spark
    zero_count_rows, count_dfs = [], []
    for namespace in (LOAD_NAMESPACE, WAREHOUSE_NAMESPACE):
        catalog_namespace = lake.namespace(namespace)
        views = {
            view.viewName
            for view in spark.sql(f"SHOW VIEWS IN {catalog_namespace}").collect()
        }
        names = {
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN {catalog_namespace}").collect()
            if not row.isTemporary
        }
        for name in sorted(names - views):
            table_df = spark.table(f"{catalog_namespace}.{name}")
            table_info = (namespace, name, len(table_df.columns))
            zero_count_rows.append((*table_info, 0))
            count_dfs.append(table_df.select(*map(lit, table_info), lit(1)))

    # Seed each table with a zero count so that empty tables still appear in the result.
    zero_counts_df = create_local_dataframe(
        spark,
        zero_count_rows,
        "namespace string, table_name string, column_count int, row_count bigint",
    )
    grouped = reduce(DataFrame.union, count_dfs, zero_counts_df).groupBy(
        "namespace", "table_name", "column_count"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"))
