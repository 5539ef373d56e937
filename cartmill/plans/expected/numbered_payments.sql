-- Going through text, an amount is rounded by its shortest spelling.
SELECT
  *, rank() OVER (ORDER BY order_id, payment_sequential NULLS FIRST) AS paymentid,
  replace(payment_type, '_', ' ') AS paymenttype, payment_value::VARCHAR::DECIMAL(18, 2) AS amount
FROM order_payments
