-- uses models
-- Delivered item flows from seller state to customer state.
, items AS (
    SELECT s.seller_state, c.customer_state, i.order_id, i.price + i.freight_value AS value,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days
    FROM stg_order_items i
    JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'),
per_order AS (
    SELECT seller_state, customer_state, order_id, count(*) AS n, sum(value) AS value, any_value(delivery_days) AS days
    FROM items GROUP BY seller_state, customer_state, order_id)
SELECT seller_state, customer_state, CAST(sum(n) AS BIGINT) AS item_count, count(*) AS order_count,
       CAST(sum(value) AS DECIMAL(23,2)) AS item_value, avg(days) AS average_delivery_days
FROM per_order GROUP BY seller_state, customer_state
