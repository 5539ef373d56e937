"""Reporting views and warehouse audits, computed directly from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.sources.folder import TableFolder
from cartmill.warehouse import audits, views


def _run_view_query(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    return views.query_view_from_source(
        spark, view_name, TableFolder(spark, data_dir).stored
    )


def v_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs: orders, revenue, average installments and payments."""
    return _run_view_query(spark, data_dir, "v_kpis")


def v_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per calendar month."""
    return _run_view_query(spark, data_dir, "v_orders_by_month")


def v_orders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per season."""
    return _run_view_query(spark, data_dir, "v_orders_by_season")


def v_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of the day."""
    return _run_view_query(spark, data_dir, "v_orders_by_hour")


def v_payment_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales line items per payment method."""
    return _run_view_query(spark, data_dir, "v_payment_preferences")


def v_avg_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of installments across all payments."""
    return _run_view_query(spark, data_dir, "v_avg_installments")


def v_avg_installments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of installments per payment method."""
    return _run_view_query(spark, data_dir, "v_avg_installments_by_type")


def v_purchases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per customer state."""
    return _run_view_query(spark, data_dir, "v_purchases_by_state")


def v_routes_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per route from seller state to customer state."""
    return _run_view_query(spark, data_dir, "v_routes_traffic")


def v_routes_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delay and late order count per route."""
    return _run_view_query(spark, data_dir, "v_routes_delay")


def v_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders delivered after their estimated delivery date."""
    return _run_view_query(spark, data_dir, "v_late_orders")


def v_delay_feedback_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between review score and delivery delay."""
    return _run_view_query(spark, data_dir, "v_delay_feedback_corr")


def v_avg_shipping_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to delivery per customer state."""
    return _run_view_query(spark, data_dir, "v_avg_shipping_time_by_state")


def v_avg_shipping_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to delivery per route."""
    return _run_view_query(spark, data_dir, "v_avg_shipping_time_by_route")


def v_avg_eta_vs_actual_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average signed and absolute difference in hours between estimated and actual delivery."""
    return _run_view_query(spark, data_dir, "v_avg_eta_vs_actual_diff")


def approx_routes_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item count and approximate order count per route."""
    return views.approx_routes_traffic(TableFolder(spark, data_dir).stored)


def category_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, shipping and rank for each product category per quarter."""
    return views.category_sales_by_quarter(TableFolder(spark, data_dir).stored)


def warehouse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per check, the stored rows that the warehouse drops as duplicates or cannot match."""
    return audits.loss_report(TableFolder(spark, data_dir).stored)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported monthly revenue against billed and paid amounts."""
    return audits.revenue_reconciliation(TableFolder(spark, data_dir).stored)
