"""The fifteen reporting views. Each is defined once in ``view_sql/`` and can be registered or queried directly.

The views read the fact table through rollups at order grain, or order and seller state grain, with the number of
order lines in ``line_count``. Order counts therefore need no ``DISTINCT``, and bulk orders do not skew joins. For the
same reason, the views aggregate per customer before joining the customer dimension. Averages use decimals so that ties
round away from zero, and hours are computed by timestamp subtraction so that they do not depend on the time zone.

**Revenue is overstated by definition.** It counts an order's first payment once per line and ignores later payments.
``audits.revenue_reconciliation`` reports the difference.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    rank,
    xxhash64,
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
from cartmill.functions.measures import round_to_cents
from cartmill.operators.joins import salted_join
from cartmill.runtime import run_concurrently
from cartmill.warehouse import star
from cartmill.warehouse.build import Warehouse, build_star_tables
from cartmill.warehouse.star import Source

VIEWS = (
    "v_kpis",
    "v_orders_by_month",
    "v_orders_by_season",
    "v_orders_by_hour",
    "v_payment_preferences",
    "v_avg_installments",
    "v_avg_installments_by_type",
    "v_purchases_by_state",
    "v_routes_traffic",
    "v_routes_delay",
    "v_late_orders",
    "v_delay_feedback_corr",
    "v_avg_shipping_time_by_state",
    "v_avg_shipping_time_by_route",
    "v_avg_eta_vs_actual_diff",
)

# Rollups over the persisted star schema. Each may reference earlier ones. Unpaid orders bypass the payment join, where
# their null join keys would all land in one task. Order lines of the busiest sellers are salted into 256 buckets each.
# Views queried together reuse a rollup's scan and shuffle only if they have identical filters and aggregates below the
# shuffle. The not-null filter inferred from a join on orderid, which every line passes, is therefore explicit for all
# views. The count is always positive: checking it prevents pushdown of the customer, day and payment filters below the
# shuffle, and stops the count from being pruned from any view.
_STAR_ROLLUPS = {
    "order_revenue": """
        SELECT orderid, paymentvalue, count(*) AS line_count,
          if(count(*) > 0, userid, NULL) AS userid,
          if(count(*) > 0, timekey, NULL) AS timekey,
          if(count(*) > 0, paymentid, NULL) AS paymentid
        FROM {fact_sales} line WHERE orderid IS NOT NULL
        GROUP BY orderid, line.userid, line.timekey, line.paymentid, paymentvalue HAVING count(*) > 0""",
    "order_payments": """
        SELECT line_count, paymentvalue, paymentsequential, paymenttype, paymentinstallments
        FROM {order_revenue} JOIN {dim_payments} USING (paymentid)
        UNION ALL
        SELECT line_count, NULL, NULL, NULL, NULL FROM {order_revenue} WHERE paymentid IS NULL""",
    "order_times": "SELECT * FROM {order_revenue} JOIN {dim_orders} USING (orderid)",
    "seller_salts": "SELECT sellerid, 256 AS salts FROM {busy_sellers}",
    "salted_lines": """
        SELECT /*+ BROADCAST(busy) */
          orderid, userid, sellerid, pmod(hash(orderid), coalesce(salts, 1)) AS salt, count(*) AS line_count
        FROM {fact_sales} LEFT JOIN {seller_salts} busy USING (sellerid) WHERE orderid IS NOT NULL GROUP BY ALL""",
    "salted_sellers": """
        SELECT /*+ BROADCAST(busy) */ sellerid, sellerstate, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
        FROM {dim_sellers} LEFT JOIN {seller_salts} busy USING (sellerid)""",
    "origins": """
        SELECT orderid, userid, sellerstate AS origin_state, sum(line_count) AS line_count
        FROM {salted_lines} JOIN {salted_sellers} USING (sellerid, salt) GROUP BY ALL""",
    "origin_times": "SELECT * FROM {origins} JOIN {dim_orders} USING (orderid)",
}

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def load_view_sql(name: str) -> str:
    """Load a view's SQL template, with its input relations as ``{placeholders}``."""
    return (files(__package__) / "view_sql" / f"{name}.sql").read_text("utf-8")


def register_views(warehouse: Warehouse) -> None:
    """Create or replace all views in the warehouse namespace. They are not materialized, so they reflect every rebuild."""
    inputs = {name: table.name for name, table in warehouse.tables().items()}
    inputs["busy_sellers"] = warehouse.busy_sellers().name
    for name, rollup in _STAR_ROLLUPS.items():
        inputs[name] = f"({rollup.format_map(inputs)})"
    for name in VIEWS:
        query = load_view_sql(name).format_map(inputs)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.namespace}.{name} AS\n{query}"
        )


def refresh_reporting(
    warehouse: Warehouse, source: Source, count_sellers: bool = True
) -> None:
    """Rebuild the star schema and register the views.

    A seller with multiple versions is not rejected and is counted once per version.
    """
    # Creating a view lists its tables' files, so it must not run while those tables are being replaced.
    tables, _ = run_concurrently(
        warehouse.spark,
        [lambda: build_star_tables(source), lambda: register_views(warehouse)],
    )
    warehouse.replace_all(tables, count_sellers)


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.sql(f"SELECT * FROM {warehouse.namespace}.{name}")


def view_row_counts(warehouse: Warehouse) -> DataFrame:
    """Query each registered view by name and return its row count."""
    counts = [read_view(warehouse, name).agg(lit(name), count("*")) for name in VIEWS]
    return reduce(DataFrame.union, counts).toDF("view_name", "row_count")


def query_view_from_source(spark: SparkSession, name: str, source: Source) -> DataFrame:
    """Run a view's query directly on the source tables, returning the rows it would have after a rebuild."""
    query = load_view_sql(name)
    inputs = {
        relation: build(source)
        for relation, build in _DIRECT_INPUTS.items()
        if f"{{{relation}}}" in query
    }
    return spark.sql(query, **inputs)


def approx_routes_traffic(source: Source) -> DataFrame:
    """Return the line count and a HyperLogLog estimate of distinct orders per route, without aggregating by order."""
    customers = star.dim_users(source(USERS)).select(
        "userid", col("userstate").alias("dest_state")
    )
    orders = salted_join(
        star.select_order_headers(source(ORDERS)),
        customers,
        ["userid"],
        spread_by=["orderid"],
    )
    order_lines = star.select_order_lines(source(ORDER_ITEMS))
    route_lines = salted_join(
        _build_lines_with_seller_state(source),
        orders,
        ["orderid"],
        ["order_item_id"],
        probe=order_lines,
    )
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("orderid"), _HLL_PRECISION_BITS)
    )
    return route_lines.groupBy("origin_state", "dest_state").agg(
        count("*").alias("line_count"),
        least(estimate, count("*")).alias("approx_orders"),
    )


def category_sales_by_quarter(source: Source) -> DataFrame:
    """Aggregate lines, orders, sales and shipping by quarter and product category, and rank the categories by sales.

    An order is counted once in each of its categories. Lines with an unmatched product, an unmatched order or a null
    order date are excluded.
    """
    categories = star.dim_products(source(PRODUCTS)).select(
        "productid", "productcategory"
    )
    lines = salted_join(
        star.select_order_lines(source(ORDER_ITEMS)),
        categories,
        ["productid"],
        ["orderid", "order_item_id"],
    )
    # These sums still include orphaned order lines, whose amounts may be arbitrarily large.
    order_totals = lines.groupBy("orderid", "productcategory").agg(
        count("*").alias("lines"),
        *(
            F.sum(round_to_cents(name, 38)).alias(name)
            for name in ("price", "shippingcost")
        ),
    )
    dated_orders = order_totals.join(
        star.select_order_headers(source(ORDERS)).dropna(subset="orderdate"), "orderid"
    )

    def sum_amount(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).cast("decimal(20,2)")

    year = F.year("orderdate").cast("smallint")
    quarter = F.quarter("orderdate").cast("tinyint")
    totals = dated_orders.groupBy(
        year.alias("year"), quarter.alias("quarter"), "productcategory"
    ).agg(
        F.sum("lines").alias("lines"),
        count("*").alias("orders"),
        sum_amount("price").alias("sales"),
        sum_amount("shippingcost").alias("shipping"),
    )
    rank_window = Window.partitionBy("year", "quarter").orderBy(desc("sales"))
    return totals.withColumn("sales_rank", rank().over(rank_window))


def _build_order_sales(source: Source) -> DataFrame:
    line_counts = (
        star.select_order_lines(source(ORDER_ITEMS))
        .groupBy("orderid")
        .agg(count("*").alias("line_count"))
    )
    return line_counts.join(star.select_order_headers(source(ORDERS)), "orderid")


def _build_orders_with_payments(source: Source) -> DataFrame:
    payments = star.filter_first_payments(star.select_payment_details(source(PAYMENTS)))
    return (
        _build_order_sales(source)
        .join(payments, "orderid", "left")
        .withColumn("paymentvalue", round_to_cents("paymentvalue"))
    )


def _build_lines_with_seller_state(source: Source) -> DataFrame:
    seller_states = star.dim_sellers(source(SELLERS)).select(
        "sellerid", col("sellerstate").alias("origin_state")
    )
    return salted_join(
        star.select_order_lines(source(ORDER_ITEMS)),
        seller_states,
        ["sellerid"],
        ["orderid", "order_item_id"],
    )


def _build_order_origins(source: Source) -> DataFrame:
    origins = (
        _build_lines_with_seller_state(source)
        .groupBy("orderid", "origin_state")
        .agg(count("*").alias("line_count"))
    )
    return origins.join(star.select_order_headers(source(ORDERS)), "orderid")


# The same view inputs, built from the source tables. Lines are aggregated before the join to orders, and payments
# need no surrogate keys.
_DIRECT_INPUTS: dict[str, Callable[[Source], DataFrame]] = {
    "order_revenue": _build_orders_with_payments,
    "order_payments": _build_orders_with_payments,
    "order_times": _build_order_sales,
    "origins": _build_order_origins,
    "origin_times": _build_order_origins,
    "dim_users": lambda source: star.dim_users(source(USERS)),
    "dim_orders": lambda source: star.dim_orders(source(ORDERS)),
    "dim_feedback": lambda source: star.dim_feedback(source(FEEDBACK)),
    "dim_payments": lambda source: star.select_payment_details(source(PAYMENTS)),
}
