-- Gapless ids without a window over all payments: sort them into ranges, then shift each range's own row numbers.
INSERT OVERWRITE DIRECTORY '${scratch}/ranged_payments' USING parquet
SELECT *, spark_partition_id() AS range_no, monotonically_increasing_id() AS row_no
FROM (SELECT * FROM ${payments} ORDER BY order_id, payment_sequential);

-- One row per range, and so at most one per shuffle partition: few enough for this window and for a broadcast.
INSERT OVERWRITE DIRECTORY '${scratch}/range_shifts' USING parquet
SELECT range_no, sum(payments) OVER (ORDER BY range_no) - last_row_no AS shift
FROM (
  SELECT range_no, count(*) AS payments, max(row_no) AS last_row_no
  FROM parquet.`${scratch}/ranged_payments`
  GROUP BY ALL
);

INSERT OVERWRITE ${warehouse}.dim_payments
SELECT /*+ BROADCAST(shifts) */
  row_no + shift, payment_sequential, replace(payment_type, '_', ' '), payment_installments
FROM parquet.`${scratch}/ranged_payments` JOIN parquet.`${scratch}/range_shifts` shifts USING (range_no);
