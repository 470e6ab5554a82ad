-- uses models
-- Non-null values outside their accepted lists.
SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, CAST(order_status AS VARCHAR) AS value, count(*) AS occurrences FROM stg_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('approved','canceled','created','delivered','invoiced','processing','shipped','unavailable') GROUP BY order_status
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'review_score' AS column_name, CAST(review_score AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1,2,3,4,5) GROUP BY review_score
