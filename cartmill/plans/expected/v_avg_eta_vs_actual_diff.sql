SELECT
  sign(signed) * ((200 * abs(signed) + n) // (2 * n)) / 100 AS avg_diff_hours,
  ((200 * unsigned + n) // (2 * n)) / 100 AS avg_abs_diff_hours,
  late::BIGINT AS late_orders,
  ifnull(n, 0) AS total_with_eta_and_actual
FROM (
  SELECT sum(gap) AS signed, sum(abs(gap)) AS unsigned, nullif(count(gap), 0) AS n, sum(is_late::INT) AS late
  FROM (
    SELECT
      date_sub('hour', estimated_time_delivery, delivered_date) AS gap,
      delivered_date > estimated_time_delivery AS is_late
    FROM shop_orders
  )
)
