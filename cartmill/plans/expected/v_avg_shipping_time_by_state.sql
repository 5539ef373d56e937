SELECT
  userstate AS dest_state,
  sign(sum(ship_hours)) * ((200 * abs(sum(ship_hours)) + 24 * count(*)) // (48 * count(*))) / 100 AS avg_ship_days,
  count(*) AS shipments
FROM {{sales_lines}} JOIN {{dim_users}} ON userid = user_name
WHERE ship_hours IS NOT NULL
GROUP BY ALL
