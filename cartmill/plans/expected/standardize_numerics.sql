SELECT
  session_id,
  z[1] AS administrative, z[2] AS administrative_duration, z[3] AS informational, z[4] AS informational_duration,
  z[5] AS productrelated_duration, z[6] AS bouncerates, z[7] AS pagevalues, z[8] AS specialday
FROM (
  SELECT session_id, list((v - centre) / scale ORDER BY slot) AS z
  FROM {{numeric_values}} JOIN {{feature_scales}} USING (column_name)
  GROUP BY ALL
)
