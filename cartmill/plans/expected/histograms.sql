WITH layout AS (
  SELECT
    column_name, min_value AS low, max_value - min_value AS span, 2 * (q75 - q25) / pow(non_null, 1 / 3) AS width,
    if(span = 0, 1, least(50, if(width = 0, floor(sqrt(non_null)), ceil(span / width))))::INT AS bins
  FROM {{numeric_summary}}
  WHERE non_null > 0
),
hits AS (
  SELECT column_name, if(span = 0, 0, least(floor((v - low) * bins / span), bins - 1))::INT AS bin_no, count(*) AS n
  FROM {{numeric_values}} JOIN layout USING (column_name)
  WHERE v IS NOT NULL
  GROUP BY ALL
)
SELECT
  column_name, bin_no, low + bin_no * span / bins AS bin_low, low + (bin_no + 1) * span / bins AS bin_high,
  ifnull(n, 0) AS sessions
FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM layout) LEFT JOIN hits USING (column_name, bin_no)
