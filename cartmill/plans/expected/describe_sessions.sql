SELECT * FROM {{numeric_summary}}
UNION ALL BY NAME
SELECT
  column_name, sum(n)::BIGINT AS non_null, nullif(count(v), 0) AS distinct_values,
  first(v ORDER BY n DESC, v) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT column_name, v, count(v) AS n FROM {{text_values}} GROUP BY ALL)
GROUP BY ALL
