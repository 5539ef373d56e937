-- The slot, centre and scale of each numeric model feature.
SELECT
  column_name, (rank() OVER (ORDER BY column_no) - 1)::INT AS slot,
  if(min(v) = max(v), min(v), avg(v)) AS centre, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
FROM {{numeric_values}}
WHERE column_name NOT IN ('productrelated', 'exitrates')
GROUP BY column_name, column_no
