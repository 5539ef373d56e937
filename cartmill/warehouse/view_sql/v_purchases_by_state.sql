-- Orders and revenue per customer state. Revenue takes the order's first payment once per line.
WITH per_customer AS (
  SELECT userid, count(*) AS order_count, sum(paymentvalue * line_count) AS amount
  FROM {order_revenue}
  GROUP BY ALL
)
SELECT userstate AS state, sum(order_count) AS orders, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue
FROM per_customer JOIN {dim_users} USING (userid)
GROUP BY ALL
ORDER BY orders DESC, state
