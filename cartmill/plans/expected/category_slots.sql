-- The indicator slot of each category.
SELECT DISTINCT column_name, v, (dense_rank() OVER (ORDER BY column_no, v) - 1)::INT AS slot
FROM {{text_values}}
WHERE v IS NOT NULL AND column_name <> 'revenue'
