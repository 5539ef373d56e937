SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY sales DESC)::INT AS sales_rank
FROM (
  SELECT
    year(order_date)::SMALLINT AS year, quarter(order_date)::TINYINT AS quarter, productcategory,
    count(*) AS lines, count(DISTINCT order_id) AS orders,
    ifnull(sum(price), 0)::DECIMAL(20, 2) AS sales, ifnull(sum(shipping), 0)::DECIMAL(20, 2) AS shipping
  FROM {{sales_lines}} JOIN {{dim_products}} ON product_id = productid
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
