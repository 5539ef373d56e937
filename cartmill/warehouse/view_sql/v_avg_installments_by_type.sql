-- Mean installments per payment method, over all payments that state them.
SELECT
  paymenttype,
  CAST(round(CAST(sum(paymentinstallments) AS DECIMAL(19, 0)) / count(*), 2) AS DOUBLE) AS avg_installments
FROM {dim_payments}
WHERE paymentinstallments IS NOT NULL
GROUP BY ALL
ORDER BY avg_installments DESC, paymenttype
