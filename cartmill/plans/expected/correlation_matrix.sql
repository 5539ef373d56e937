SELECT
  column_a, column_b, count(x) AS pairs,
  if(min(x) < max(x) AND min(y) < max(y), round_even(corr(x, y), 3) + 0, NULL) AS corr
FROM (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
  FROM {{numeric_values}} a JOIN {{numeric_values}} b USING (session_id)
)
GROUP BY ALL
