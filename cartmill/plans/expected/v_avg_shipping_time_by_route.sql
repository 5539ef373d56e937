SELECT
  origin_state, dest_state,
  sign(sum(ship_hours)) * ((200 * abs(sum(ship_hours)) + 24 * count(*)) // (48 * count(*))) / 100 AS avg_ship_days,
  count(*) AS shipments
FROM {{routed_lines}}
WHERE ship_hours IS NOT NULL
GROUP BY ALL
