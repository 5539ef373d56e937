SELECT
  column_name, q25, q50, q75,
  least(q25, min(v) FILTER (v >= fence_low)) AS whisker_low,
  greatest(q75, max(v) FILTER (v <= fence_high)) AS whisker_high
FROM {{fenced_values}}
GROUP BY column_name, q25, q50, q75
