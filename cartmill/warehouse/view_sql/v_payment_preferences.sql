-- Sales lines per method of their order's first payment.
SELECT paymenttype, sum(line_count) AS payments
FROM {order_payments}
WHERE paymentsequential IS NOT NULL
GROUP BY ALL
ORDER BY payments DESC, paymenttype
