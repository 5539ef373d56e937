-- The days on which something happened to an order, from a single scan.
INSERT OVERWRITE ${warehouse}.dim_time
SELECT year(d) * 10000 + month(d) * 100 + day(d), d, year(d), quarter(d), month(d), day(d), dayofweek(d)
FROM (
  SELECT DISTINCT CAST(moment AS DATE) AS d
  FROM ${orders}
  LATERAL VIEW explode(array(order_date, order_approved_date, pickup_date, delivered_date)) AS moment
  WHERE moment IS NOT NULL
);
