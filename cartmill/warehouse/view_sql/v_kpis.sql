-- Headline figures. Revenue, installments and payments take the order's first payment once per line.
SELECT
  count(*) AS total_orders,
  CAST(sum(paymentvalue * line_count) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(round(try_divide(
    CAST(sum(paymentinstallments * line_count) AS DECIMAL(19, 0)),
    sum(line_count) FILTER (WHERE paymentinstallments IS NOT NULL)
  ), 2) AS DOUBLE) AS avg_installments,
  coalesce(sum(line_count) FILTER (WHERE paymentsequential IS NOT NULL), 0) AS total_payments
FROM {order_payments}
