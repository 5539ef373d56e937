-- One row per version of a seller that differs in more than the case of city and state.
INSERT OVERWRITE ${warehouse}.dim_sellers
SELECT DISTINCT seller_id, seller_zip_code, upper(seller_city), upper(seller_state)
FROM ${sellers};
