-- How far deliveries fall from their estimates, in whole hours that are negative when early.
WITH gaps AS (
  SELECT
    (delivereddate - estimatedtimedelivery) DIV INTERVAL '1' HOUR AS gap,
    delivereddate > estimatedtimedelivery AS is_late
  FROM {dim_orders}
)
SELECT
  CAST(round(try_divide(CAST(sum(gap) AS DECIMAL(19, 0)), count(gap)), 2) AS DOUBLE) AS avg_diff_hours,
  CAST(round(try_divide(CAST(sum(abs(gap)) AS DECIMAL(19, 0)), count(gap)), 2) AS DOUBLE) AS avg_abs_diff_hours,
  sum(CAST(is_late AS INT)) AS late_orders,
  count(gap) AS total_with_eta_and_actual
FROM gaps
