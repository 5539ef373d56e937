"""Transformations that build the sales star schema's seven dimensions and fact table from the loaded tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    dayofweek,
    explode,
    month,
    quarter,
    upper,
    year,
)

from cartmill.datasets import FEEDBACK, PRODUCTS, USERS, Dataset
from cartmill.functions.measures import round_to_cents, to_date_key
from cartmill.operators.dedup import keep_first_per_key
from cartmill.operators.joins import salted_join
from cartmill.operators.numbering import add_row_numbers

# A callable that returns the loaded rows of a dataset.
type Source = Callable[[Dataset], DataFrame]

FACT = "fact_sales"
MONEY_DIGITS = 10

# Orders with at most this many lines are too small to cause skew.
BULK_ORDER_LINE_THRESHOLD = 1000

# Schemas of the published tables. The first column of each dimension is its primary key.
SCHEMAS = {
    "dim_users": "userid string, userzipcode string, usercity string, userstate string",
    "dim_sellers": "sellerid string, sellerzipcode string, sellercity string, sellerstate string",
    "dim_products": (
        "productid string, productcategory string, productnamelength int, productdescriptionlength int, "
        "productphotosqty int, productweight_g int, productlength_cm int, productheight_cm int, productwidth_cm int"
    ),
    "dim_orders": (
        "orderid string, orderstatus string, orderdate timestamp_ntz, orderapproveddate timestamp_ntz, "
        "pickupdate timestamp_ntz, delivereddate timestamp_ntz, estimatedtimedelivery timestamp_ntz"
    ),
    "dim_feedback": (
        "feedbackid string, orderid string, feedbackscore int, feedbackformsentdate timestamp_ntz, "
        "feedbackanswerdate timestamp_ntz"
    ),
    "dim_time": (
        "timekey int, fulldate date, year smallint, quarter tinyint, month tinyint, day tinyint, dayofweek tinyint"
    ),
    "dim_payments": "paymentid bigint, paymentsequential int, paymenttype string, paymentinstallments int",
    FACT: (
        "orderid string, productid string, userid string, sellerid string, paymentid bigint, timekey int, "
        "price decimal(10,2), shippingcost decimal(10,2), paymentvalue decimal(10,2)"
    ),
}


def columns_of(table: str) -> list[str]:
    return [column_ddl.split()[0] for column_ddl in SCHEMAS[table].split(", ")]


def get_primary_key(table: str) -> str | None:
    return None if table == FACT else columns_of(table)[0]


def dim_users(users: DataFrame) -> DataFrame:
    """Return one row per customer, keeping the address that sorts first as stored so rebuilds are deterministic."""
    deduplicated = keep_first_per_key(
        users.select(USERS.columns), ["user_name"], USERS.columns[1:]
    )
    normalized = deduplicated.withColumns(
        {name: upper(name) for name in ("customer_city", "customer_state")}
    )
    return normalized.toDF(*columns_of("dim_users"))


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return distinct seller rows after uppercasing city and state. Conflicting rows for a seller are all kept."""
    normalized = sellers.select(
        "seller_id", "seller_zip_code", upper("seller_city"), upper("seller_state")
    )
    return normalized.toDF(*columns_of("dim_sellers")).distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Return all products, replacing null categories with ``N/A``. Empty categories are left unchanged."""
    return (
        products.select(PRODUCTS.columns)
        .fillna({"product_category": "N/A"})
        .toDF(*columns_of("dim_products"))
    )


def dim_orders(orders: DataFrame) -> DataFrame:
    """Return all orders with their status and five timestamps. The customer key is stored in the fact table."""
    return select_order_headers(orders).select(columns_of("dim_orders"))


def dim_feedback(feedback: DataFrame) -> DataFrame:
    """Deduplicate reviews by id, keeping the row that sorts first.

    A review linked to multiple orders keeps only one of them. An order may still have multiple reviews.
    """
    deduplicated = keep_first_per_key(
        feedback.select(FEEDBACK.columns), ["feedback_id"], FEEDBACK.columns[1:]
    )
    return deduplicated.toDF(*columns_of("dim_feedback"))


def dim_time(orders: DataFrame) -> DataFrame:
    """Return each date on which an order was placed, approved, picked up or delivered. Sunday is day 1 of the week."""
    timestamps = array(
        "order_date", "order_approved_date", "pickup_date", "delivered_date"
    )
    dates = orders.select(explode(timestamps).alias("time")).select(
        col("time").cast("date").alias("fulldate")
    )
    return (
        dates.dropna()
        .distinct()
        .select(
            to_date_key("fulldate").alias("timekey"),
            "fulldate",
            year("fulldate").cast("smallint").alias("year"),
            quarter("fulldate").cast("tinyint").alias("quarter"),
            month("fulldate").cast("tinyint").alias("month"),
            dayofmonth("fulldate").cast("tinyint").alias("day"),
            dayofweek("fulldate").cast("tinyint").alias("dayofweek"),
        )
    )


def assign_payment_keys(payments: DataFrame) -> DataFrame:
    """Assign surrogate keys 1 to N by order id and sequence. Keys shift when payments are added between rebuilds."""
    return add_row_numbers(
        select_payment_details(payments), ["orderid", "paymentsequential"], "paymentid"
    )


def dim_payments(keyed_payments: DataFrame) -> DataFrame:
    """Return all payments from ``assign_payment_keys``, without the order id and amount."""
    return keyed_payments.select(columns_of("dim_payments"))


def fact_sales(
    items: DataFrame, orders: DataFrame, keyed_payments: DataFrame
) -> DataFrame:
    """Return one row per order line that has a matching order, with its customer and date keys.

    The order's first payment is repeated on each of its lines. ``order_item_id`` is included only for sorting on write
    and is not part of the table schema.
    """
    headers = select_order_headers(orders).join(
        filter_first_payments(keyed_payments), "orderid", "left"
    )
    lines = select_order_lines(items)
    sales = salted_join(
        lines,
        headers,
        ["orderid"],
        spread_by=["order_item_id"],
        probe=_find_bulk_order_lines(lines),
    )
    return round_amounts_to_cents(sales).select(*columns_of(FACT), "order_item_id")


def _find_bulk_order_lines(lines: DataFrame) -> DataFrame:
    """Return lines numbered outside the range 0 to ``BULK_ORDER_LINE_THRESHOLD``, to detect bulk orders.

    Line numbers are unique within an order, so an order that exhausts the range must have such lines. Parquet
    statistics let the scan skip row groups that contain none.
    """
    return lines.filter(~col("order_item_id").between(0, BULK_ORDER_LINE_THRESHOLD))


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select orders with warehouse column names, including the customer and date keys."""
    return orders.select(
        col("order_id").alias("orderid"),
        col("user_name").alias("userid"),
        to_date_key("order_date").alias("timekey"),
        col("order_status").alias("orderstatus"),
        col("order_date").alias("orderdate"),
        col("order_approved_date").alias("orderapproveddate"),
        col("pickup_date").alias("pickupdate"),
        col("delivered_date").alias("delivereddate"),
        col("estimated_time_delivery").alias("estimatedtimedelivery"),
    )


def select_order_lines(items: DataFrame) -> DataFrame:
    """Select order lines with warehouse column names."""
    return items.selectExpr(
        "order_id AS orderid",
        "order_item_id",
        "product_id AS productid",
        "seller_id AS sellerid",
        "price",
        "shipping_cost AS shippingcost",
    )


def select_payment_details(payments: DataFrame) -> DataFrame:
    """Select payments with warehouse column names, replacing underscores in the payment type with spaces."""
    return payments.selectExpr(
        "order_id AS orderid",
        "payment_sequential AS paymentsequential",
        "replace(payment_type, '_', ' ') AS paymenttype",
        "payment_installments AS paymentinstallments",
        "payment_value AS paymentvalue",
    )


def filter_first_payments(payment_details: DataFrame) -> DataFrame:
    return payment_details.filter(col("paymentsequential") == 1)


def round_amounts_to_cents(lines: DataFrame) -> DataFrame:
    """Round the fact table's three amount columns to cents. A decimal overflow fails the job."""
    return lines.withColumns(
        {
            name: round_to_cents(name, MONEY_DIGITS)
            for name in ("price", "shippingcost", "paymentvalue")
        }
    )
