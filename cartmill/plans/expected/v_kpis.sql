-- Here and in the other views, a mean is rounded to hundredths in integer arithmetic.
SELECT
  count(DISTINCT order_id) AS total_orders,
  sum(amount)::DECIMAL(20, 2) AS total_revenue,
  sign(sum(installments)) * ((200 * abs(sum(installments)) + count(installments)) // nullif(2 * count(installments), 0))
    / 100 AS avg_installments,
  count(paymentid) AS total_payments
FROM {{sales_lines}}
