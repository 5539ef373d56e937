"""Rebuild the star schema from a folder of Spark SQL scripts, for teams that keep their transformations in SQL."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from cartmill.datasets import COMMERCE_DATASETS
from cartmill.runtime import (
    run_concurrently,
    create_local_dataframe,
    ensure_checkpoint_folder,
)
from cartmill.sources.paths import new_folder
from cartmill.warehouse.build import Warehouse
from cartmill.warehouse.star import FACT, SCHEMAS, Source

BUNDLED_SCRIPTS = Path(__file__).with_name("build_sql")
_BUILD_STEPS = (["create_tables"], [name for name in SCHEMAS if name != FACT], [FACT])


def build_from_scripts(
    warehouse: Warehouse, source: Source, folder: Path = BUNDLED_SCRIPTS
) -> DataFrame:
    """Run ``create_tables.sql``, then the seven ``dim_*.sql`` scripts concurrently, then ``fact_sales.sql``.

    Every statement must end with a semicolon. Scripts may use the placeholders ``${warehouse}`` (the staging
    namespace), ``${location}`` (the folder where each table must be stored under its own name), ``${scratch}`` (a
    shared temporary folder for this build) and any dataset name, such as ``${orders}``, for a view of its business
    columns. The staged tables replace the warehouse tables once all scripts have run. Key conflicts are reported but
    do not block publishing.

    Returns ``table_name``, ``row_count`` and ``key_conflicts`` for each table.
    """
    spark = warehouse.spark
    with warehouse.new_version() as version, new_folder(
        spark, ensure_checkpoint_folder(spark), "scripts-"
    ) as scratch:
        views = {
            dataset.name: f"{dataset.name}_{version.name}"
            for dataset in COMMERCE_DATASETS
        }
        staging_namespace = f"draft_{version.name}"
        template_vars = {
            "warehouse": staging_namespace,
            "location": version.path,
            "scratch": scratch.path,
            **views,
        }
        # Render all nine scripts up front to fail fast on a missing script or an unknown placeholder.
        steps = [
            [
                _load_script_template(folder, name).substitute(template_vars)
                for name in step
            ]
            for step in _BUILD_STEPS
        ]
        spark.sql(
            f"CREATE NAMESPACE {staging_namespace} LOCATION :location",
            {"location": f"{scratch.path}/draft"},
        )
        try:
            for dataset in COMMERCE_DATASETS:
                source(dataset).select(dataset.columns).createTempView(
                    views[dataset.name]
                )
            for scripts in steps:
                run_concurrently(
                    spark,
                    [partial(spark.sql, f"BEGIN\n{script}\nEND") for script in scripts],
                )
        finally:
            spark.sql(f"DROP NAMESPACE {staging_namespace} CASCADE")
            for view in views.values():
                spark.catalog.dropTempView(view)
        audit_results = warehouse.audit_keys(version, SCHEMAS)
        warehouse.switch_to(version, SCHEMAS)

    rows = [(name, *row) for name, row in audit_results.items()]
    return create_local_dataframe(
        spark, rows, "table_name string, row_count bigint, key_conflicts bigint"
    )


def _load_script_template(folder: Path, name: str) -> Template:
    return Template((folder / f"{name}.sql").read_text("utf-8"))
