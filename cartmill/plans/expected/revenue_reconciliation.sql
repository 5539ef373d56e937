WITH per_order AS (
  SELECT
    order_id, strftime(order_date, '%Y-%m') AS ym,
    sum(ifnull(amount, 0)) AS shown, sum(ifnull(price, 0) + ifnull(shipping, 0)) AS charged
  FROM {{sales_lines}}
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
SELECT
  ym, count(*) AS orders, sum(shown)::DECIMAL(20, 2) AS reported, sum(charged)::DECIMAL(20, 2) AS billed,
  sum(ifnull(received, 0))::DECIMAL(20, 2) AS paid, sum(shown - ifnull(received, 0))::DECIMAL(20, 2) AS overstated
FROM per_order
LEFT JOIN (SELECT order_id, sum(amount) AS received FROM {{numbered_payments}} GROUP BY ALL) USING (order_id)
GROUP BY ALL
