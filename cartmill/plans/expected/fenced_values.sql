-- Each value of the numeric model features, with its column's quartiles and fences.
SELECT *, q25 - 1.5 * (q75 - q25) AS fence_low, q75 + 1.5 * (q75 - q25) AS fence_high
FROM {{numeric_values}} JOIN {{numeric_summary}} USING (column_name)
WHERE column_name NOT IN ('productrelated', 'exitrates')
