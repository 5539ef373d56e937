SELECT count(*) FILTER (delivered_date > estimated_time_delivery) AS late_orders FROM shop_orders
