SELECT paymenttype, sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100 AS avg_installments
FROM (
  SELECT replace(payment_type, '_', ' ') AS paymenttype, sum(payment_installments) AS total, count(*) AS n
  FROM order_payments
  WHERE payment_installments IS NOT NULL
  GROUP BY ALL
)
