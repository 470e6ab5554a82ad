-- uses models
-- Days between consecutive orders of a person, per month of their first order.
, seq AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', lag(order_purchase_date) OVER w, order_purchase_date) AS INTEGER) AS days,
           row_number() OVER w AS n,
           CAST(date_trunc('month', min(order_purchase_date) OVER (PARTITION BY customer_unique_id)) AS DATE) AS cohort_month
    FROM fct_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)),
repeats AS (
    SELECT cohort_month, days,
           row_number() OVER (PARTITION BY cohort_month ORDER BY days) AS pos,
           count(*) OVER (PARTITION BY cohort_month) AS total
    FROM seq WHERE n > 1)
SELECT cohort_month, any_value(total) AS repeat_orders,
       CAST(max(days) FILTER (WHERE pos = CAST(ceil(0.5 * total) AS BIGINT)) AS INTEGER) AS p50_days,
       CAST(max(days) FILTER (WHERE pos = CAST(ceil(0.9 * total) AS BIGINT)) AS INTEGER) AS p90_days,
       avg(days) AS average_days
FROM repeats GROUP BY cohort_month
