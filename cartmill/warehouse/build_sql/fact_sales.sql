-- Each line of a known order. The order's first payment repeats on all its lines.
-- Lines meet their order on the key and a block of 1024 line numbers, which spreads a bulk order over many tasks.
WITH order_lines AS (
  SELECT *, coalesce(order_item_id, 0) DIV 1024 AS block FROM ${order_items}
),
first_payments AS (
  SELECT /*+ BROADCAST(shifts) */ order_id, row_no + shift AS paymentid, payment_value
  FROM parquet.`${scratch}/ranged_payments` JOIN parquet.`${scratch}/range_shifts` shifts USING (range_no)
  WHERE payment_sequential = 1
),
heads AS (
  SELECT order_id, block, user_name, order_date, paymentid, payment_value
  FROM (SELECT DISTINCT order_id, block FROM order_lines)
  JOIN ${orders} USING (order_id)
  LEFT JOIN first_payments USING (order_id)
)
INSERT OVERWRITE ${warehouse}.fact_sales
SELECT
  order_id, product_id, user_name, seller_id, paymentid,
  year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS timekey,
  price, shipping_cost, payment_value
FROM order_lines JOIN heads USING (order_id, block)
ORDER BY timekey, order_id, order_item_id;
