-- The orders replica after the change feed: latest version per order wins,
-- a deletion wins ties, then the greatest row content; a deleted latest
-- version removes the order.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        synced_at DESC, is_deleted DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM order_changes),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id)
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM latest WHERE NOT is_deleted
