SELECT 'fact_sales' AS table_name, count(*) AS row_count, 0 AS key_conflicts FROM {{fact_sales}}
UNION ALL SELECT 'dim_users', count(*), count(*) - count(DISTINCT userid) FROM {{dim_users}}
UNION ALL SELECT 'dim_sellers', count(*), count(*) - count(DISTINCT sellerid) FROM {{dim_sellers}}
UNION ALL SELECT 'dim_products', count(*), count(*) - count(DISTINCT productid) FROM {{dim_products}}
UNION ALL SELECT 'dim_orders', count(*), count(*) - count(DISTINCT orderid) FROM {{dim_orders}}
UNION ALL SELECT 'dim_feedback', count(*), count(*) - count(DISTINCT feedbackid) FROM {{dim_feedback}}
UNION ALL SELECT 'dim_time', count(*), count(*) - count(DISTINCT timekey) FROM {{dim_time}}
UNION ALL SELECT 'dim_payments', count(*), count(*) - count(DISTINCT paymentid) FROM {{dim_payments}}
