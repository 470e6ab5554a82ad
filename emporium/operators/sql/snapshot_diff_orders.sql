-- Orders that differ between the replica and the replica after the feed.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        synced_at DESC, is_deleted DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM order_changes),
latest AS (SELECT * FROM ranked WHERE rn = 1),
new_snapshot AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id)
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    FROM latest WHERE NOT is_deleted)
SELECT coalesce(o.order_id, n.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'insert'
            WHEN n.order_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type
FROM market_orders o FULL OUTER JOIN new_snapshot n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL
   OR o.customer_id IS DISTINCT FROM n.customer_id
   OR o.order_status IS DISTINCT FROM n.order_status
   OR o.order_purchase_timestamp IS DISTINCT FROM n.order_purchase_timestamp
   OR o.order_approved_at IS DISTINCT FROM n.order_approved_at
   OR o.order_delivered_carrier_date IS DISTINCT FROM n.order_delivered_carrier_date
   OR o.order_delivered_customer_date IS DISTINCT FROM n.order_delivered_customer_date
   OR o.order_estimated_delivery_date IS DISTINCT FROM n.order_estimated_delivery_date
