"""Data quality audits on the loaded tables that measure what the warehouse and its views drop or misreport."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cartmill.datasets import (
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    USERS,
)
from cartmill.functions.measures import round_to_cents, format_year_month
from cartmill.warehouse import star
from cartmill.warehouse.star import Source

# The name of the checked table and an expression for its number of failed rows per key value.
type _Check = tuple[str, Column]


def loss_report(source: Source) -> DataFrame:
    """Count duplicate and unmatched rows, returning one row per check. Null keys never match.

    All checks on the same key share one aggregation of per-table row counts by key value. No joins are used, so
    duplicates cause no fan-out and hot keys cause no skew.
    """
    items, orders, payments, feedback = map(
        source, (ORDER_ITEMS, ORDERS, PAYMENTS, FEEDBACK)
    )
    first_payments = payments.filter(col("payment_sequential") == 1)
    reports = [
        _run_checks(
            "order_id",
            {
                "orders": orders,
                "items": items,
                "payments": payments,
                "firsts": first_payments,
                "feedback": feedback,
            },
            item_without_order=_build_unmatched_check("items", "orders"),
            order_without_item=_build_unmatched_check("orders", "items"),
            order_without_first_payment=_build_unmatched_check("orders", "firsts"),
            payment_without_order=_build_unmatched_check("payments", "orders"),
            feedback_without_order=_build_unmatched_check("feedback", "orders"),
        ),
        _run_checks(
            "user_name",
            {"users": source(USERS), "orders": orders},
            user_repeated=_build_duplicate_check("users"),
            order_without_user=_build_unmatched_check("orders", "users"),
        ),
        _run_checks(
            "seller_id",
            {"sellers": source(SELLERS), "items": items},
            seller_repeated=_build_duplicate_check("sellers"),
            item_without_seller=_build_unmatched_check("items", "sellers"),
        ),
        _run_checks(
            "product_id",
            {"products": source(PRODUCTS), "items": items},
            item_without_product=_build_unmatched_check("items", "products"),
        ),
        _run_checks(
            "feedback_id",
            {"feedback": feedback},
            feedback_repeated=_build_duplicate_check("feedback"),
        ),
    ]
    return reduce(DataFrame.union, reports)


def _build_duplicate_check(table: str) -> _Check:
    return table, greatest(col(table) - 1, lit(0))


def _build_unmatched_check(table: str, reference_table: str) -> _Check:
    return table, when(col("key").isNull() | (col(reference_table) == 0), col(table))


def _run_checks(
    key: str, tables: Mapping[str, DataFrame], **checks: _Check
) -> DataFrame:
    tagged_keys = [
        df.select(col(key).alias("key"), lit(index).alias("no"))
        for index, df in enumerate(tables.values())
    ]
    count_exprs = [
        count_if(col("no") == index).alias(name) for index, name in enumerate(tables)
    ]
    results = [
        struct(
            lit(name).alias("check_name"),
            _sum_or_zero(table).alias("rows_checked"),
            _sum_or_zero(failed_count).alias("rows_failed"),
        )
        for name, (table, failed_count) in checks.items()
    ]
    counts_by_key = (
        reduce(DataFrame.union, tagged_keys).groupBy("key").agg(*count_exprs)
    )
    return counts_by_key.agg(array(*results).alias("results")).select(inline("results"))


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def revenue_reconciliation(source: Source) -> DataFrame:
    """Reconcile the monthly revenue reported by the views against billed and paid amounts.

    ``billed`` sums price and shipping over the order lines, ``paid`` counts each payment once, and ``overstated`` is
    ``reported`` minus ``paid``. Only orders with a date and at least one line are included. Null amounts count as 0.
    """
    line_totals = (
        star.select_order_lines(source(ORDER_ITEMS))
        .groupBy("orderid")
        .agg(
            count("*").alias("line_count"),
            (
                _sum_or_zero(round_to_cents("price"))
                + _sum_or_zero(round_to_cents("shippingcost"))
            ).alias("billed"),
        )
    )
    payments = star.select_payment_details(source(PAYMENTS)).withColumn(
        "amount", round_to_cents("paymentvalue")
    )
    payment_totals = payments.groupBy("orderid").agg(
        F.sum("amount").alias("paid"),
        F.sum(when(col("paymentsequential") == 1, col("amount"))).alias("first"),
    )
    orders = star.select_order_headers(source(ORDERS)).filter(
        col("orderdate").isNotNull()
    )
    reported = _sum_or_zero(col("first") * col("line_count"))
    totals = {
        "reported": reported,
        "billed": _sum_or_zero("billed"),
        "paid": _sum_or_zero("paid"),
        "overstated": reported - _sum_or_zero("paid"),
    }
    return (
        orders.join(line_totals, "orderid")
        .join(payment_totals, "orderid", "left")
        .groupBy(format_year_month("timekey").alias("ym"))
        .agg(
            count("*").alias("orders"),
            *[
                total.cast("decimal(20,2)").alias(name)
                for name, total in totals.items()
            ],
        )
    )
