-- Declared source constraints: duplicate keys, nulls and over-long states.
SELECT 'customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'customers', 'not_null', 'customer_id', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
UNION ALL
SELECT 'customers', 'not_null', 'customer_unique_id', (SELECT count(*) FROM customers WHERE customer_unique_id IS NULL)
UNION ALL
SELECT 'customers', 'state_length', 'customer_state', (SELECT count(*) FROM customers WHERE length(customer_state) > 2)
UNION ALL
SELECT 'geolocation' AS table_name, 'primary_key' AS rule, 'geolocation_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM geolocation WHERE geolocation_id IS NOT NULL GROUP BY geolocation_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'geolocation', 'not_null', 'geolocation_id', (SELECT count(*) FROM geolocation WHERE geolocation_id IS NULL)
UNION ALL
SELECT 'geolocation', 'state_length', 'geolocation_state', (SELECT count(*) FROM geolocation WHERE length(geolocation_state) > 2)
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'products', 'not_null', 'product_id', (SELECT count(*) FROM products WHERE product_id IS NULL)
UNION ALL
SELECT 'sellers' AS table_name, 'primary_key' AS rule, 'seller_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'sellers', 'not_null', 'seller_id', (SELECT count(*) FROM sellers WHERE seller_id IS NULL)
UNION ALL
SELECT 'sellers', 'state_length', 'seller_state', (SELECT count(*) FROM sellers WHERE length(seller_state) > 2)
UNION ALL
SELECT 'market_orders' AS table_name, 'primary_key' AS rule, 'order_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM market_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'market_orders', 'not_null', 'order_id', (SELECT count(*) FROM market_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'market_orders', 'not_null', 'customer_id', (SELECT count(*) FROM market_orders WHERE customer_id IS NULL)
UNION ALL
SELECT 'order_items' AS table_name, 'primary_key' AS rule, 'order_id,order_item_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'order_items', 'not_null', 'order_id', (SELECT count(*) FROM order_items WHERE order_id IS NULL)
UNION ALL
SELECT 'order_items', 'not_null', 'order_item_id', (SELECT count(*) FROM order_items WHERE order_item_id IS NULL)
UNION ALL
SELECT 'order_payments' AS table_name, 'primary_key' AS rule, 'order_id,payment_sequential' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'order_payments', 'not_null', 'order_id', (SELECT count(*) FROM order_payments WHERE order_id IS NULL)
UNION ALL
SELECT 'order_payments', 'not_null', 'payment_sequential', (SELECT count(*) FROM order_payments WHERE payment_sequential IS NULL)
UNION ALL
SELECT 'order_reviews' AS table_name, 'primary_key' AS rule, 'review_row_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM order_reviews WHERE review_row_id IS NOT NULL GROUP BY review_row_id HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'order_reviews', 'not_null', 'review_row_id', (SELECT count(*) FROM order_reviews WHERE review_row_id IS NULL)
UNION ALL
SELECT 'category_translation' AS table_name, 'primary_key' AS rule, 'product_category_name' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)), 0) AS BIGINT) AS failed_rows
UNION ALL
SELECT 'category_translation', 'not_null', 'product_category_name', (SELECT count(*) FROM category_translation WHERE product_category_name IS NULL)
