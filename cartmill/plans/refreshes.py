"""End-to-end refresh jobs that ingest incoming data and then rebuild a report or retrain a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cartmill.datasets import LABEL_CLASSES, LABEL, SESSIONS
from cartmill.ml import training
from cartmill.ml.features import add_visit_ids, filter_labelled
from cartmill.ml.split import TRAIN
from cartmill.plans.loads import LoadSandbox
from cartmill.runtime import run_concurrently, checkpoint_dataframe
from cartmill.warehouse.build import Warehouse, build_star_tables
from cartmill.warehouse.views import read_view, refresh_reporting


def csv_to_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all commerce CSV files, rebuild the warehouse, and return the delays per route."""
    sandbox = LoadSandbox(spark, data_dir)
    tables_by_dataset = sandbox.load_each(sandbox.load_csv)
    warehouse = Warehouse(sandbox.lake)
    refresh_reporting(warehouse, lambda dataset: tables_by_dataset[dataset].rows())
    return read_view(warehouse, "v_routes_delay")


def api_to_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly orders and revenue in the published view before and after loading the API fetches."""
    sandbox = LoadSandbox(spark, data_dir)
    warehouse = Warehouse(sandbox.lake)

    def read_monthly_sales(suffix: str) -> DataFrame:
        return read_view(warehouse, "v_orders_by_month").toDF(
            "ym", f"orders_{suffix}", f"revenue_{suffix}"
        )

    def snapshot_baseline() -> DataFrame:
        refresh_reporting(warehouse, sandbox.folder.stored, count_sellers=False)
        return checkpoint_dataframe(read_monthly_sales("before"))

    # The loads write to copies, so the baseline can be computed from the stored tables concurrently.
    baseline, tables_by_dataset = run_concurrently(
        spark, [snapshot_baseline, lambda: sandbox.load_each(sandbox.load_api)]
    )
    warehouse.replace_all(
        build_star_tables(lambda dataset: tables_by_dataset[dataset].rows())
    )
    return baseline.join(read_monthly_sales("after"), "ym", "right").fillna(
        {"orders_before": 0}
    )


def csv_to_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit files, retrain and save the model on the updated table, and return per-class test metrics."""
    sandbox = LoadSandbox(spark, data_dir)
    visits = checkpoint_dataframe(
        add_visit_ids(filter_labelled(sandbox.load_csv(SESSIONS).rows()))
    )
    result = training.train_purchase_model(
        sandbox.lake, visits, training.model_path(sandbox.lake)
    )

    train_counts = (
        result.predictions.filter(col("split") == TRAIN).groupBy(LABEL).count()
    )
    class_metrics = result.report.filter(
        col("scope").isin(*LABEL_CLASSES)
    ).withColumnRenamed("scope", LABEL)
    count_columns = coalesce("count", lit(0)).alias("train_rows"), col("support").alias(
        "test_rows"
    )
    return class_metrics.join(train_counts, LABEL, "left").select(
        LABEL, *count_columns, "precision", "recall", "f1"
    )
