-- For each order and seller, the seller's other orders and reviews before the purchase.
WITH pairs AS (
    SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS purchased,
           o.order_delivered_customer_date AS delivered,
           coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late
    FROM order_items i JOIN market_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL),
orders_before AS (
    SELECT p.order_id, p.seller_id,
           count(*) FILTER (WHERE q.purchased < p.purchased) AS earlier_orders,
           count(*) FILTER (WHERE q.delivered < p.purchased) AS delivered_orders,
           count(*) FILTER (WHERE q.delivered < p.purchased AND q.late) AS late_orders
    FROM pairs p LEFT JOIN pairs q ON q.seller_id = p.seller_id AND q.order_id <> p.order_id
    WHERE p.purchased IS NOT NULL GROUP BY ALL),
reviews_before AS (
    SELECT p.order_id, p.seller_id, count(*) AS review_count, avg(r.review_score) AS average_review_score
    FROM pairs p JOIN pairs q ON q.seller_id = p.seller_id AND q.order_id <> p.order_id
    JOIN order_reviews r ON r.order_id = q.order_id
    WHERE r.review_answer_timestamp < p.purchased AND r.review_score IS NOT NULL GROUP BY ALL)
SELECT o.order_id, o.seller_id, earlier_orders, delivered_orders, late_orders,
       coalesce(review_count, 0) AS review_count, average_review_score
FROM orders_before o LEFT JOIN reviews_before r ON r.order_id = o.order_id AND r.seller_id = o.seller_id
