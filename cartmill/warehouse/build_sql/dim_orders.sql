-- Every order. Its customer is on the fact.
INSERT OVERWRITE ${warehouse}.dim_orders
SELECT * EXCEPT (user_name)
FROM ${orders};
