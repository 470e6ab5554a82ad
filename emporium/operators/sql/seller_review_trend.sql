-- uses models
-- Monthly review score and poor-review share of each seller's delivered orders.
, seller_orders AS (
    SELECT DISTINCT seller_id, order_id FROM stg_order_items WHERE seller_id IS NOT NULL)
SELECT s.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(*) AS reviewed_orders,
       avg(r.average_review_score) AS average_score,
       avg(CASE WHEN r.average_review_score <= 2 THEN 1.0 ELSE 0.0 END) AS poor_share
FROM seller_orders s
JOIN stg_orders o ON s.order_id = o.order_id
JOIN int_order_reviews_aggregated r ON s.order_id = r.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND r.average_review_score IS NOT NULL
GROUP BY 1, 2
