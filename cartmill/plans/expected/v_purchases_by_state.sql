SELECT userstate AS state, count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(20, 2) AS revenue
FROM {{sales_lines}} JOIN {{dim_users}} ON userid = user_name
GROUP BY ALL
