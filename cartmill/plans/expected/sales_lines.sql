-- Each line of a known order, with that order and its first payment.
SELECT
  order_id, order_item_id, product_id, seller_id, user_name, order_date, delivered_date, estimated_time_delivery,
  strftime(order_date, '%Y%m%d')::INT AS timekey, date_sub('hour', order_date, delivered_date) AS ship_hours,
  price::VARCHAR::DECIMAL(18, 2) AS price, shipping_cost::VARCHAR::DECIMAL(18, 2) AS shipping,
  paymentid, paymenttype, payment_installments AS installments, amount
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN (FROM {{numbered_payments}} WHERE payment_sequential = 1) USING (order_id)
