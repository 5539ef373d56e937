SELECT
  order_id AS orderid, product_id AS productid, user_name AS userid, seller_id AS sellerid, paymentid, timekey,
  price::DECIMAL(10, 2) AS price, shipping::DECIMAL(10, 2) AS shippingcost, amount::DECIMAL(10, 2) AS paymentvalue
FROM {{sales_lines}}
