-- Orders per route from seller state to customer state. An order counts once on each of its routes.
WITH per_customer AS (
  SELECT userid, origin_state, count(*) AS order_count
  FROM {origins}
  GROUP BY ALL
)
SELECT origin_state, userstate AS dest_state, sum(order_count) AS orders
FROM per_customer JOIN {dim_users} USING (userid)
GROUP BY ALL
ORDER BY orders DESC, origin_state, dest_state
