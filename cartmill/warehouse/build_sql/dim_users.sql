-- One row per customer: the least address as stored, nulls last.
INSERT OVERWRITE ${warehouse}.dim_users
SELECT user_name, address.customer_zip_code, upper(address.customer_city), upper(address.customer_state)
FROM (
  SELECT
    user_name,
    min(struct(
      customer_zip_code IS NULL, customer_zip_code,
      customer_city IS NULL, customer_city,
      customer_state IS NULL, customer_state
    )) AS address
  FROM ${users}
  GROUP BY ALL
);
