-- Orders and revenue per calendar month. Revenue takes the order's first payment once per line.
SELECT format_string('%04d-%02d', month_key DIV 100, month_key % 100) AS ym, orders, revenue
FROM (
  SELECT
    timekey DIV 100 AS month_key,
    count(*) AS orders,
    CAST(sum(paymentvalue * line_count) AS DECIMAL(20, 2)) AS revenue
  FROM {order_revenue}
  WHERE timekey IS NOT NULL
  GROUP BY ALL
)
ORDER BY ym
