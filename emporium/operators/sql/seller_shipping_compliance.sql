-- uses models
-- Delivered items per seller and month handed to the carrier by the shipping limit.
, items AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, i.seller_id,
           o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL AS known,
           o.order_delivered_carrier_date <= i.shipping_limit_date AS on_time
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
SELECT month, seller_id, count(*) AS item_count,
       count(*) FILTER (WHERE known) AS items_with_times,
       count(*) FILTER (WHERE known AND on_time) AS handed_over_on_time,
       CAST(count(*) FILTER (WHERE known AND on_time) AS DOUBLE) / nullif(count(*) FILTER (WHERE known), 0) AS on_time_share
FROM items GROUP BY 1, 2
