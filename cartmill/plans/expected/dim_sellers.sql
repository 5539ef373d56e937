SELECT
  seller_id AS sellerid, seller_zip_code AS sellerzipcode,
  upper(seller_city) AS sellercity, upper(seller_state) AS sellerstate
FROM shop_sellers
GROUP BY ALL
