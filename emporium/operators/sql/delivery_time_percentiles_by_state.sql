-- uses models
-- Nearest-rank median and 90th percentile of delivery days per customer state.
, d AS (
    SELECT c.customer_state,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days
    FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_purchase_timestamp IS NOT NULL),
ranked AS (
    SELECT customer_state, days,
           row_number() OVER (PARTITION BY customer_state ORDER BY days) AS pos,
           count(*) OVER (PARTITION BY customer_state) AS n
    FROM d)
SELECT customer_state, any_value(n) AS order_count,
       CAST(max(days) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS INTEGER) AS p50_days,
       CAST(max(days) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS INTEGER) AS p90_days
FROM ranked GROUP BY customer_state
