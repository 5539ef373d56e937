WITH grouped AS (
  SELECT column_name, v, unnest(if(revenue IN ('TRUE', 'FALSE'), [revenue, 'all'], ['all'])) AS label_group
  FROM {{numeric_values}}
  WHERE v IS NOT NULL
),
bandwidths AS (
  SELECT
    column_name, label_group, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h,
    if(label_group = 'all', 3, 2) AS c
  FROM grouped
  GROUP BY column_name, label_group
  HAVING low < high
),
grid AS (
  SELECT *, unnest(range(100))::INT AS point_no FROM bandwidths
),
densities AS (
  SELECT column_name, label_group, point_no, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS exact
  FROM (SELECT *, low - c * h + point_no * (high - low + 2 * c * h) / 99 AS x FROM grid)
  JOIN grouped USING (column_name, label_group)
  GROUP BY ALL
)
SELECT * EXCLUDE (exact), if(exact < 1e-12, 0, exact) AS density FROM densities
