-- Mean delay over lines, late orders and all orders per route.
-- The delay is in calendar days but lateness compares full times, so an order can be late by 0 days.
WITH per_customer AS (
  SELECT
    userid,
    origin_state,
    sum(datediff(delivereddate, estimatedtimedelivery) * line_count) AS delay_days,
    sum(line_count) AS line_count,
    count_if(delivereddate > estimatedtimedelivery) AS late_count,
    count(*) AS order_count
  FROM {origin_times}
  WHERE delivereddate IS NOT NULL AND estimatedtimedelivery IS NOT NULL
  GROUP BY ALL
)
SELECT
  origin_state,
  userstate AS dest_state,
  CAST(round(CAST(sum(delay_days) AS DECIMAL(19, 0)) / sum(line_count), 2) AS DOUBLE) AS avg_delay_days,
  sum(late_count) AS late_orders,
  sum(order_count) AS total_orders
FROM per_customer JOIN {dim_users} USING (userid)
GROUP BY ALL
ORDER BY avg_delay_days DESC, origin_state, dest_state
