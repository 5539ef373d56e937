-- Mean installments over all payments. Each counts once here, so this differs from the figure in v_kpis.
SELECT
  CAST(round(try_divide(CAST(sum(paymentinstallments) AS DECIMAL(19, 0)), count(paymentinstallments)), 2) AS DOUBLE)
    AS avg_installments
FROM {dim_payments}
