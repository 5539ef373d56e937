WITH checked (dataset, has_null, excess, copy_no) AS (
  SELECT
    'users', user_name IS NULL,
    greatest(length(user_name) - 64, length(customer_zip_code) - 20,
      length(customer_city) - 128, length(customer_state) - 128),
    row_number() OVER (PARTITION BY user_name)
  FROM shop_users
  UNION ALL
  SELECT
    'sellers', seller_id IS NULL,
    greatest(length(seller_id) - 64, length(seller_zip_code) - 20,
      length(seller_city) - 128, length(seller_state) - 128),
    row_number() OVER (PARTITION BY seller_id)
  FROM shop_sellers
  UNION ALL
  SELECT
    'products', product_id IS NULL,
    greatest(length(product_id) - 64, length(product_category) - 64),
    row_number() OVER (PARTITION BY product_id)
  FROM shop_products
  UNION ALL
  SELECT
    'orders', order_id IS NULL,
    greatest(length(order_id) - 32, length(user_name) - 64, length(order_status) - 64),
    row_number() OVER (PARTITION BY order_id)
  FROM shop_orders
  UNION ALL
  SELECT
    'order_items', order_id IS NULL OR order_item_id IS NULL,
    greatest(length(order_id) - 64, length(product_id) - 64, length(seller_id) - 64),
    row_number() OVER (PARTITION BY order_id, order_item_id)
  FROM order_items
  UNION ALL
  SELECT
    'payments', order_id IS NULL OR payment_sequential IS NULL,
    greatest(length(order_id) - 64, length(payment_type) - 64),
    row_number() OVER (PARTITION BY order_id, payment_sequential)
  FROM order_payments
  UNION ALL
  SELECT
    'feedback', feedback_id IS NULL OR order_id IS NULL,
    greatest(length(feedback_id) - 32, length(order_id) - 32),
    row_number() OVER (PARTITION BY feedback_id, order_id)
  FROM order_feedback
)
SELECT
  dataset, count(copy_no) AS "rows", count(*) FILTER (has_null) AS null_key, count(*) FILTER (excess > 0) AS too_long,
  count(*) FILTER (copy_no > 1 AND NOT has_null) AS repeated_key
FROM unnest(['users', 'sellers', 'products', 'orders', 'order_items', 'payments', 'feedback']) datasets (dataset)
LEFT JOIN checked USING (dataset)
GROUP BY ALL
