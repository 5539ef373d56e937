WITH fact AS {{fact_sales}}
SELECT 'timekey' AS lookup_column, * FROM fact
WHERE timekey = (SELECT timekey FROM fact GROUP BY timekey ORDER BY count(timekey) DESC, timekey LIMIT 1)
UNION ALL
SELECT 'orderid' AS lookup_column, * FROM fact
WHERE orderid = (SELECT orderid FROM fact GROUP BY orderid ORDER BY count(orderid) DESC, orderid LIMIT 1)
UNION ALL
SELECT 'productid' AS lookup_column, * FROM fact
WHERE productid = (SELECT productid FROM fact GROUP BY productid ORDER BY count(productid) DESC, productid LIMIT 1)
UNION ALL
SELECT 'paymentid' AS lookup_column, * FROM fact
WHERE paymentid = (SELECT paymentid FROM fact GROUP BY paymentid ORDER BY count(paymentid) DESC, paymentid LIMIT 1)
