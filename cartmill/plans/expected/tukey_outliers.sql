SELECT
  column_name, fence_low, fence_high, count(*) FILTER (v < fence_low OR v > fence_high) AS outliers,
  100 * outliers / count(*) AS outlier_percent
FROM {{fenced_values}}
GROUP BY column_name, fence_low, fence_high
