SELECT DISTINCT ON (user_name)
  user_name AS userid, customer_zip_code AS userzipcode,
  upper(customer_city) AS usercity, upper(customer_state) AS userstate
FROM shop_users
ORDER BY customer_zip_code NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST
