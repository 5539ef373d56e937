SELECT hour(order_date)::INT AS order_hour, count(*) AS orders
FROM shop_orders SEMI JOIN order_items USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
