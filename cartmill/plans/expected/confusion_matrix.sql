SELECT actual, predicted, count(revenue) AS sessions
FROM (VALUES ('FALSE', 'FALSE'), ('FALSE', 'TRUE'), ('TRUE', 'FALSE'), ('TRUE', 'TRUE')) cells (actual, predicted)
LEFT JOIN web_sessions ON revenue = actual AND if(pagevalues > 0, 'TRUE', 'FALSE') = predicted
GROUP BY ALL
