-- Nine advisory source checks on raw values; a null key counts as an orphan.
SELECT check_name, CAST(failed_rows AS BIGINT) AS failed_rows FROM (
    SELECT 'orders_without_customer' AS check_name,
           (SELECT count(*) FROM market_orders o
             WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)) AS failed_rows
    UNION ALL SELECT 'items_without_order', (SELECT count(*) FROM order_items i
             WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id))
    UNION ALL SELECT 'items_without_product', (SELECT count(*) FROM order_items i
             WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
    UNION ALL SELECT 'items_without_seller', (SELECT count(*) FROM order_items i
             WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
    UNION ALL SELECT 'payments_without_order', (SELECT count(*) FROM order_payments p
             WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = p.order_id))
    UNION ALL SELECT 'reviews_without_order', (SELECT count(*) FROM order_reviews r
             WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = r.order_id))
    UNION ALL SELECT 'invalid_review_scores', (SELECT count(*) FROM order_reviews
             WHERE review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5)
    UNION ALL SELECT 'negative_item_prices', (SELECT count(*) FROM order_items WHERE price < 0 OR freight_value < 0)
    UNION ALL SELECT 'negative_payment_values', (SELECT count(*) FROM order_payments WHERE payment_value < 0)
) ORDER BY check_name
