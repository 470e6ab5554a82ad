-- uses models
-- Each day of the calendar joined with the orders that are open on it.
, kept AS (
    SELECT CAST(order_purchase_timestamp AS date) AS purchased, CAST(order_delivered_customer_date AS date) AS delivered,
           CAST(order_delivered_carrier_date AS date) AS shipped, CAST(order_estimated_delivery_date AS date) AS estimate
    FROM stg_orders
    WHERE order_purchase_timestamp IS NOT NULL
      AND order_status IN ('approved', 'created', 'delivered', 'invoiced', 'processing', 'shipped')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(purchased) FROM kept), (SELECT max(purchased) FROM kept), INTERVAL 1 DAY)) AS date) AS day)
SELECT day, count(purchased) AS open_orders, count(*) FILTER (WHERE shipped <= day) AS in_transit_orders,
       count(*) FILTER (WHERE estimate < day) AS overdue_orders
FROM days LEFT JOIN kept ON purchased <= day AND (delivered IS NULL OR delivered > day)
GROUP BY day
