-- Every row that breaks a source check; rows of a failed order fail too.
WITH clean_orders AS (
    SELECT order_id FROM market_orders WHERE customer_id IN (SELECT customer_id FROM customers))
SELECT 'orders_without_customer' AS check_name, order_id AS row_id, CAST(NULL AS INTEGER) AS line_number
FROM market_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'items_without_order', order_id, order_item_id
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_without_product', order_id, order_item_id
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_without_seller', order_id, order_item_id
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'negative_item_prices', order_id, order_item_id
FROM order_items WHERE price < 0 OR freight_value < 0
UNION ALL SELECT 'payments_without_order', order_id, payment_sequential
FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'negative_payment_values', order_id, payment_sequential FROM order_payments WHERE payment_value < 0
UNION ALL SELECT 'reviews_without_order', CAST(review_row_id AS VARCHAR), NULL
FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'invalid_review_scores', CAST(review_row_id AS VARCHAR), NULL
FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
