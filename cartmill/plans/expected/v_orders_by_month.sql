SELECT strftime(order_date, '%Y-%m') AS ym, count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM {{sales_lines}}
WHERE order_date IS NOT NULL
GROUP BY ALL
