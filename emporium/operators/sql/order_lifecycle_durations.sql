-- uses models
-- Mean hours between lifecycle steps of delivered orders per month and state.
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
       count(*) AS order_count,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 3600000000.0) AS approval_hours,
       avg(date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 3600000000.0) AS handover_hours,
       avg(date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 3600000000.0) AS transit_hours,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 3600000000.0) AS total_hours
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
