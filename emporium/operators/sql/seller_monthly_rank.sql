-- uses models
-- Seller revenue per purchase month with its dense rank and previous active month.
, per_month AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, i.seller_id,
           CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2)
SELECT month, seller_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       lag(revenue) OVER (PARTITION BY seller_id ORDER BY month) AS previous_revenue
FROM per_month
