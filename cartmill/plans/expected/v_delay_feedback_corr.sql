SELECT if(min(delay) < max(delay) AND min(feedbackscore) < max(feedbackscore), corr(delay, feedbackscore), NULL) AS corr
FROM (SELECT order_id AS orderid, date_sub('hour', estimated_time_delivery, delivered_date) AS delay FROM shop_orders)
JOIN {{dim_feedback}} USING (orderid)
WHERE delay + feedbackscore IS NOT NULL
