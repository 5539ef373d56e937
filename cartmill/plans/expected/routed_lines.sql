-- Each sales line of a known customer, once per version of its seller.
SELECT *, sellerstate AS origin_state, userstate AS dest_state
FROM {{sales_lines}}
JOIN {{dim_users}} ON userid = user_name
JOIN {{dim_sellers}} ON sellerid = seller_id
