SELECT
  column_name, count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM {{numeric_values}}
GROUP BY ALL
