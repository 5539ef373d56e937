SELECT 'user_repeated' AS check_name, count(*) AS rows_checked, count(*) - count(DISTINCT user_name) AS rows_failed
FROM shop_users
UNION ALL
SELECT 'seller_repeated', count(*), count(*) - count(DISTINCT seller_id) FROM shop_sellers
UNION ALL
SELECT 'feedback_repeated', count(*), count(*) - count(DISTINCT feedback_id) FROM order_feedback
UNION ALL
SELECT 'item_without_order', count(*), count(*) - count(found.order_id)
FROM order_items LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) found USING (order_id)
UNION ALL
SELECT 'item_without_product', count(*), count(*) - count(found.product_id)
FROM order_items LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) found USING (product_id)
UNION ALL
SELECT 'item_without_seller', count(*), count(*) - count(found.seller_id)
FROM order_items LEFT JOIN (SELECT DISTINCT seller_id FROM shop_sellers) found USING (seller_id)
UNION ALL
SELECT 'order_without_user', count(*), count(*) - count(found.user_name)
FROM shop_orders LEFT JOIN (SELECT DISTINCT user_name FROM shop_users) found USING (user_name)
UNION ALL
SELECT 'order_without_item', count(*), count(*) - count(found.order_id)
FROM shop_orders LEFT JOIN (SELECT DISTINCT order_id FROM order_items) found USING (order_id)
UNION ALL
SELECT 'order_without_first_payment', count(*), count(*) - count(found.order_id)
FROM shop_orders
LEFT JOIN (SELECT DISTINCT order_id FROM order_payments WHERE payment_sequential = 1) found USING (order_id)
UNION ALL
SELECT 'payment_without_order', count(*), count(*) - count(found.order_id)
FROM order_payments LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) found USING (order_id)
UNION ALL
SELECT 'feedback_without_order', count(*), count(*) - count(found.order_id)
FROM order_feedback LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) found USING (order_id)
