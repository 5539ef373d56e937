SELECT column_name, v AS category, count(*) AS sessions, count(*) / (SELECT count(*) FROM web_sessions) AS share
FROM {{text_values}}
WHERE v IS NOT NULL
GROUP BY column_name, v
