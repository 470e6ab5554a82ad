-- Poor reviews per review date and seller of the reviewed order.
WITH order_sellers AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL)
SELECT CAST(r.review_creation_date AS DATE) AS review_date, s.seller_id, count(*) AS poor_reviews
FROM order_reviews r JOIN order_sellers s ON r.order_id = s.order_id
WHERE r.review_score IN (1, 2)
GROUP BY 1, 2
