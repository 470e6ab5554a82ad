-- uses models
-- Review satisfaction per English category; an order counts once per category.
, order_categories AS (
    SELECT DISTINCT i.order_id, p.product_category_name_english
    FROM stg_order_items i LEFT JOIN int_products_enriched p ON i.product_id = p.product_id)
SELECT oc.product_category_name_english, count(*) AS reviewed_orders,
       avg(r.average_review_score) AS average_score,
       avg(CASE WHEN r.average_review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM order_categories oc JOIN int_order_reviews_aggregated r ON oc.order_id = r.order_id
WHERE r.average_review_score IS NOT NULL
GROUP BY oc.product_category_name_english
