SELECT
  ['Winter', 'Spring', 'Summer', 'Fall'][1 + month(order_date) % 12 // 3] AS season,
  count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM {{sales_lines}}
WHERE order_date IS NOT NULL
GROUP BY ALL
