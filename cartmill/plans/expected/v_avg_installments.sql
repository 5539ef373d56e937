SELECT sign(total) * ((200 * abs(total) + n) // (2 * n)) / 100 AS avg_installments
FROM (SELECT sum(payment_installments) AS total, nullif(count(payment_installments), 0) AS n FROM order_payments)
