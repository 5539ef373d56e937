SELECT
  column_name, column_no::INT AS column_no,
  CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END AS data_type,
  count(*) AS row_count, count(v) AS non_null, count(*) - count(v) AS missing
FROM (
  SELECT column_name, column_no + 1 AS column_no, v::VARCHAR AS v FROM {{numeric_values}}
  UNION ALL
  SELECT column_name, column_no + 11, v FROM {{text_values}}
)
JOIN (DESCRIBE web_sessions) USING (column_name)
GROUP BY ALL
