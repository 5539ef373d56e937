SELECT DISTINCT
  strftime(moment, '%Y%m%d')::INT AS timekey, moment::DATE AS fulldate, year(moment)::SMALLINT AS year,
  quarter(moment)::TINYINT AS quarter, month(moment)::TINYINT AS month, day(moment)::TINYINT AS day,
  (dayofweek(moment) + 1)::TINYINT AS dayofweek
FROM (SELECT unnest([order_date, order_approved_date, pickup_date, delivered_date]) AS moment FROM shop_orders)
WHERE moment IS NOT NULL
