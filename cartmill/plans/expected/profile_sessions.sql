WITH counted AS (
  SELECT column_name, 'numeric' AS role, count(*) - count(v) AS missing, count(DISTINCT v) AS distinct_values
  FROM {{numeric_values}}
  GROUP BY ALL
  UNION ALL
  SELECT column_name, if(column_name = 'revenue', 'label', 'categorical'), count(*) - count(v), count(DISTINCT v)
  FROM {{text_values}}
  GROUP BY ALL
),
closest AS (
  SELECT DISTINCT ON (column_a) column_a AS column_name, column_b AS closest_column, corr AS closest_corr
  FROM {{correlation_matrix}}
  WHERE column_a <> column_b AND corr IS NOT NULL
  ORDER BY abs(corr) DESC, column_b
)
SELECT counted.*, column_name NOT IN ('productrelated', 'exitrates') AS kept, closest_column, closest_corr, outliers
FROM counted LEFT JOIN closest USING (column_name) LEFT JOIN {{tukey_outliers}} USING (column_name)
