WITH binned AS (
  SELECT
    session_id, column_no, column_name,
    if(min_value = max_value, 0, least(floor((v - min_value) * 20 / (max_value - min_value)), 19))::INT AS bin
  FROM {{numeric_values}} JOIN {{numeric_summary}} USING (column_name)
  WHERE v IS NOT NULL
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS sessions
FROM binned a JOIN binned b ON a.session_id = b.session_id AND a.column_no < b.column_no
GROUP BY ALL
