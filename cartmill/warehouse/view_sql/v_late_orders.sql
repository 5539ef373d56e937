-- Orders delivered strictly after their estimate, with or without lines.
SELECT count_if(delivereddate > estimatedtimedelivery) AS late_orders
FROM {dim_orders}
