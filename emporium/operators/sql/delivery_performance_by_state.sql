-- uses models
-- Delivery performance of delivered orders per customer state.
, d AS (
    SELECT c.customer_state,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN true
                ELSE false END AS is_late
    FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered')
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE is_late) AS late_orders,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / nullif(count(is_late), 0) AS late_rate,
       avg(delivery_days) AS average_delivery_days,
       avg(delay_days) AS average_delay_days
FROM d GROUP BY customer_state
