-- Every product. The measures follow the category in their declared order.
INSERT OVERWRITE ${warehouse}.dim_products
SELECT product_id, coalesce(product_category, 'N/A'), * EXCEPT (product_id, product_category)
FROM ${products};
