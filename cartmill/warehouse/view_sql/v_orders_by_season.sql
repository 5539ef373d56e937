-- Orders and revenue per season, over all years. Revenue takes the order's first payment once per line.
SELECT
  CASE
    WHEN timekey DIV 100 % 100 IN (12, 1, 2) THEN 'Winter'
    WHEN timekey DIV 100 % 100 IN (3, 4, 5) THEN 'Spring'
    WHEN timekey DIV 100 % 100 IN (6, 7, 8) THEN 'Summer'
    ELSE 'Fall'
  END AS season,
  count(*) AS orders,
  CAST(sum(paymentvalue * line_count) AS DECIMAL(20, 2)) AS revenue
FROM {order_revenue}
WHERE timekey IS NOT NULL
GROUP BY ALL
ORDER BY orders DESC, season
