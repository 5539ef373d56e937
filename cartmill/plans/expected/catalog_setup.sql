WITH stored (name, business_columns, n) AS (
  SELECT 'users', 4, count(*) FROM shop_users
  UNION ALL SELECT 'sellers', 4, count(*) FROM shop_sellers
  UNION ALL SELECT 'products', 9, count(*) FROM shop_products
  UNION ALL SELECT 'orders', 8, count(*) FROM shop_orders
  UNION ALL SELECT 'order_items', 7, count(*) FROM order_items
  UNION ALL SELECT 'payments', 5, count(*) FROM order_payments
  UNION ALL SELECT 'feedback', 5, count(*) FROM order_feedback
  UNION ALL SELECT 'sessions', 18, count(*) FROM web_sessions
)
SELECT
  'stageload' AS namespace, unnest([name, 'stg_' || name, name || '_duplicate_archive']) AS table_name,
  business_columns + 3 AS column_count, unnest([n, 0, 0]) AS row_count
FROM stored
UNION ALL
SELECT 'dwh', *, 0
FROM (
  VALUES ('dim_users', 4), ('dim_sellers', 4), ('dim_products', 9), ('dim_orders', 7), ('dim_feedback', 5),
    ('dim_time', 7), ('dim_payments', 4), ('fact_sales', 9)
)
