-- uses models
-- Payment mix per cleaned payment type.
SELECT payment_type, payment_count, order_count, total_value,
       CAST(total_value AS DOUBLE) / nullif(CAST(sum(total_value) OVER () AS DOUBLE), 0) AS value_share,
       average_installments
FROM (
    SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value,
           avg(payment_installments) AS average_installments
    FROM stg_order_payments GROUP BY payment_type)
