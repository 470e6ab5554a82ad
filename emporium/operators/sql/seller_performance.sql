-- uses models
-- Per seller: delivered items and orders, revenue, freight, late orders, review score.
, delivered AS (
    SELECT order_id,
           CASE WHEN order_delivered_customer_date IS NULL THEN NULL
                WHEN order_delivered_customer_date > order_estimated_delivery_date THEN true
                ELSE false END AS is_late
    FROM stg_orders WHERE order_status = 'delivered'),
seller_orders AS (
    SELECT i.seller_id, i.order_id, count(*) AS n, sum(i.price) AS revenue, sum(i.freight_value) AS freight,
           bool_or(d.is_late) AS late
    FROM stg_order_items i JOIN delivered d ON i.order_id = d.order_id
    WHERE i.seller_id IS NOT NULL
    GROUP BY i.seller_id, i.order_id)
SELECT s.seller_id, CAST(sum(n) AS BIGINT) AS item_count, count(*) AS order_count,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS item_revenue,
       CAST(sum(freight) AS DECIMAL(22,2)) AS freight_value,
       count(*) FILTER (WHERE late) AS late_order_count,
       avg(r.average_review_score) AS average_review_score
FROM seller_orders s LEFT JOIN int_order_reviews_aggregated r ON s.order_id = r.order_id
GROUP BY s.seller_id
