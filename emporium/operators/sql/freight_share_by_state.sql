-- uses models
-- Share of freight in delivered item value per customer state.
SELECT customer_state, count(*) AS item_count,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) + sum(freight_value) AS DOUBLE), 0) AS freight_share
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY customer_state
