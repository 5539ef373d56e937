"""Incrementally update the sales fact table and monthly aggregates as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    unix_millis,
    when,
)

from cartmill.functions.measures import round_to_cents, format_year_month
from cartmill.operators.joins import prefilter_by_batch_keys, salted_join
from cartmill.runtime import run_concurrently, checkpoint_dataframe, get_schema_ddl
from cartmill.sources.lake import Lake
from cartmill.streaming.batches import (
    STREAM_NAMESPACE,
    create_batch_table,
    aggregate_batch_by_key,
    process_available,
    with_running_counts,
)
from cartmill.warehouse import star

_FACT_SCHEMA = (
    "orderid string, order_item_id int, productid string, userid string, sellerid string, timekey int, "
    "price decimal(10,2), shippingcost decimal(10,2), paymentvalue decimal(10,2)"
)
# Streaming state per order id: the order header, once received, and the arrival time of the order's first line.
_STATE_COLUMNS = ("has_order", "userid", "timekey", "seen_at")


def build_fact_sales(
    lake: Lake, items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join streaming order lines to streaming orders, whichever arrives first, and return the fact rows written so far.

    A stream-stream join would keep every line in state indefinitely, with all lines of an order in one partition. This
    job instead keeps one state row per order id, which must be unique in ``orders``, and salts the join to spread bulk
    orders across tasks. A line that arrives before its order is written once to a pending table. That table is read
    only when a batch contains a late-arriving order, and only as far back as that order's first line.
    """
    lines = star.select_order_lines(items).withColumn(
        "seen_at", unix_millis(current_timestamp())
    )
    order_flags = (lit(True).alias(name) for name in ("is_order", "has_order"))
    headers = star.select_order_headers(orders).select(
        "orderid", "userid", "timekey", *order_flags
    )
    first_payments = star.filter_first_payments(
        star.select_payment_details(payments)
    ).select("orderid", "paymentvalue")
    fact_table = create_batch_table(lake, "fact_sales", _FACT_SCHEMA)
    pending_table = create_batch_table(lake, "waiting_lines", get_schema_ddl(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint_dataframe(batch)
        batch_orders = aggregate_batch_by_key(
            batch.select("orderid", "rows_so_far", "is_order", *_STATE_COLUMNS),
            "orderid",
        )
        known_orders = batch_orders.filter("has_order").withColumn(
            "is_awaited", col("is_order") & ~col("is_new")
        )
        min_seen_at = F.min(when(col("is_awaited"), col("seen_at")))
        n_known, n_late, pending_since = known_orders.agg(
            count("*"), count_if("is_awaited"), min_seen_at
        ).first()

        new_lines = batch.filter(isnull("rows_so_far") & isnull("is_order"))
        candidate_lines = new_lines.select(
            *lines.columns, lit(batch_id).alias("batch_id")
        )
        if n_late:
            pending_lines = pending_table.read().filter(
                (col("batch_id") < batch_id) & (col("seen_at") >= pending_since)
            )
            retry_lines = prefilter_by_batch_keys(
                pending_lines, known_orders.filter("is_awaited"), ["orderid"], n_late
            )
            candidate_lines = candidate_lines.unionByName(retry_lines)

        enriched_orders = known_orders.drop("seen_at").join(
            prefilter_by_batch_keys(first_payments, known_orders, ["orderid"], n_known),
            "orderid",
            "left",
        )
        joined = salted_join(
            candidate_lines,
            enriched_orders,
            ["orderid"],
            ["order_item_id"],
            keep_unmatched=True,
        )
        output_lines = checkpoint_dataframe(
            joined.filter((col("batch_id") == batch_id) | col("is_awaited"))
        )
        run_concurrently(
            lake.spark,
            [
                lambda: fact_table.write_partition(
                    star.round_amounts_to_cents(output_lines.filter("has_order")),
                    batch_id,
                ),
                lambda: pending_table.write_partition(
                    output_lines.filter(isnull("has_order")), batch_id
                ),
            ],
        )

    stream_with_counts = with_running_counts(
        lines.unionByName(headers, allowMissingColumns=True), "orderid", _STATE_COLUMNS
    )
    process_available(
        lake, "fact_sales", stream_with_counts, write_batch, mode="update"
    )
    return fact_table.read().drop("batch_id")


def track_orders_by_month(
    lake: Lake, items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Update the ``orders_by_month`` table after each micro-batch of order lines, and return it.

    An order is counted once, in the batch that contains its first line. Its first payment is added to revenue per line.
    """
    order_months = (
        star.select_order_headers(orders)
        .dropna(subset="timekey")
        .select("orderid", format_year_month("timekey").alias("ym"))
    )
    first_payments = star.filter_first_payments(star.select_payment_details(payments))
    schema = "ym string, orders bigint, revenue decimal(20,2)"
    increments_table = create_batch_table(lake, "orders_by_month_additions", schema)
    totals_table = lake.table(STREAM_NAMESPACE, "orders_by_month", schema).create()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_orders = aggregate_batch_by_key(batch, "orderid")
        n_orders = batch_orders.count()
        batch_months, batch_payments = (
            prefilter_by_batch_keys(df, batch_orders, ["orderid"], n_orders)
            for df in (order_months, first_payments)
        )
        sales = batch_orders.join(batch_months, "orderid").join(
            batch_payments, "orderid", "left"
        )
        increments = sales.groupBy("ym").agg(
            count_if("is_new").alias("orders"),
            F.sum(round_to_cents("paymentvalue") * col("rows")).alias("revenue"),
        )
        increments_table.write_partition(increments, batch_id)
        sum_exprs = [F.sum(name).alias(name) for name in ("orders", "revenue")]
        totals_table.overwrite(increments_table.read().groupBy("ym").agg(*sum_exprs))

    stream_with_counts = with_running_counts(
        star.select_order_lines(items).select("orderid"), "orderid"
    )
    process_available(
        lake, "orders_by_month", stream_with_counts, write_batch, mode="update"
    )
    return totals_table.read()
