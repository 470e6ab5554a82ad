-- uses models
-- Payment orders whose fact total is missing or off by more than 0.01.
, expected_payments AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS expected_total_payment_value
    FROM stg_order_payments GROUP BY order_id),
reconcile_payment_totals AS (
    SELECT e.order_id, f.total_payment_value AS actual_total_payment_value, e.expected_total_payment_value
    FROM expected_payments e LEFT JOIN fct_orders f ON e.order_id = f.order_id
    WHERE f.order_id IS NULL
       OR abs(coalesce(f.total_payment_value, 0) - e.expected_total_payment_value) > 0.01)
SELECT * FROM reconcile_payment_totals
