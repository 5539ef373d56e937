SELECT paymenttype, count(*) AS payments FROM {{sales_lines}} WHERE paymentid IS NOT NULL GROUP BY ALL
