-- Orders with at least one line, per hour of the day at which they were placed.
SELECT hour(orderdate) AS order_hour, count(*) AS orders
FROM {order_times}
WHERE orderdate IS NOT NULL
GROUP BY ALL
ORDER BY order_hour
