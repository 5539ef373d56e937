SELECT
  origin_state, dest_state,
  sign(sum(delay)) * ((200 * abs(sum(delay)) + count(*)) // (2 * count(*))) / 100 AS avg_delay_days,
  count(DISTINCT order_id) FILTER (delivered_date > estimated_time_delivery) AS late_orders,
  count(DISTINCT order_id) AS total_orders
FROM (SELECT *, delivered_date::DATE - estimated_time_delivery::DATE AS delay FROM {{routed_lines}})
WHERE delay IS NOT NULL
GROUP BY ALL
