-- Mean days from order to delivery per route, from whole hours. Shipments are lines, not orders.
WITH per_customer AS (
  SELECT
    userid,
    origin_state,
    sum(((delivereddate - orderdate) DIV INTERVAL '1' HOUR) * line_count) AS ship_hours,
    sum(line_count) AS line_count
  FROM {origin_times}
  WHERE orderdate IS NOT NULL AND delivereddate IS NOT NULL
  GROUP BY ALL
)
SELECT
  origin_state,
  userstate AS dest_state,
  CAST(round(CAST(sum(ship_hours) AS DECIMAL(19, 0)) / (24 * sum(line_count)), 2) AS DOUBLE) AS avg_ship_days,
  sum(line_count) AS shipments
FROM per_customer JOIN {dim_users} USING (userid)
GROUP BY ALL
ORDER BY avg_ship_days DESC, origin_state, dest_state
