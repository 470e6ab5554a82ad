-- uses models
-- The 110 model tests with their failure counts.
, expected_payments AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS expected_total_payment_value
    FROM stg_order_payments GROUP BY order_id),
reconcile_payment_totals AS (
    SELECT e.order_id, f.total_payment_value AS actual_total_payment_value, e.expected_total_payment_value
    FROM expected_payments e LEFT JOIN fct_orders f ON e.order_id = f.order_id
    WHERE f.order_id IS NULL
       OR abs(coalesce(f.total_payment_value, 0) - e.expected_total_payment_value) > 0.01)
SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'stg_customers' AS model_name, 'customer_unique_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_customers WHERE customer_unique_id IS NULL) AS failures
UNION ALL
SELECT 'stg_customers' AS model_name, 'customer_state' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_customers WHERE customer_state IS NULL) AS failures
UNION ALL
SELECT 'stg_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_orders' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_orders WHERE order_status IS NULL) AS failures
UNION ALL
SELECT 'stg_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_orders', 'order_status', 'accepted_values', (SELECT count(DISTINCT order_status) FROM stg_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('approved','canceled','created','delivered','invoiced','processing','shipped','unavailable'))
UNION ALL
SELECT 'stg_orders', 'customer_id', 'relationships', (SELECT count(*) FROM stg_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = ch.customer_id))
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_item_key' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE order_item_key IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_item_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'product_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'seller_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'price' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE price IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model_name, 'freight_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_items WHERE freight_value IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items', 'order_item_key', 'unique', (SELECT count(*) FROM (SELECT order_item_key FROM stg_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1))
UNION ALL
SELECT 'stg_order_items', 'order_id', 'relationships', (SELECT count(*) FROM stg_order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id))
UNION ALL
SELECT 'stg_order_items', 'product_id', 'relationships', (SELECT count(*) FROM stg_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = ch.product_id))
UNION ALL
SELECT 'stg_order_items', 'seller_id', 'relationships', (SELECT count(*) FROM stg_order_items ch WHERE ch.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_sellers p WHERE p.seller_id = ch.seller_id))
UNION ALL
SELECT 'stg_products' AS model_name, 'product_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'stg_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_sellers' AS model_name, 'seller_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_sellers WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'stg_sellers' AS model_name, 'seller_state' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_sellers WHERE seller_state IS NULL) AS failures
UNION ALL
SELECT 'stg_sellers', 'seller_id', 'unique', (SELECT count(*) FROM (SELECT seller_id FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1))
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_payment_key' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE order_payment_key IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_sequential' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE payment_sequential IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_type' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE payment_type IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_installments' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE payment_installments IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_payments WHERE payment_value IS NULL) AS failures
UNION ALL
SELECT 'stg_order_payments', 'order_payment_key', 'unique', (SELECT count(*) FROM (SELECT order_payment_key FROM stg_order_payments WHERE order_payment_key IS NOT NULL GROUP BY order_payment_key HAVING count(*) > 1))
UNION ALL
SELECT 'stg_order_payments', 'order_id', 'relationships', (SELECT count(*) FROM stg_order_payments ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id))
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_review_key' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_reviews WHERE order_review_key IS NULL) AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'review_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_reviews WHERE review_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_reviews WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'review_score' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_order_reviews WHERE review_score IS NULL) AS failures
UNION ALL
SELECT 'stg_order_reviews', 'order_review_key', 'unique', (SELECT count(*) FROM (SELECT order_review_key FROM stg_order_reviews WHERE order_review_key IS NOT NULL GROUP BY order_review_key HAVING count(*) > 1))
UNION ALL
SELECT 'stg_order_reviews', 'review_score', 'accepted_values', (SELECT count(DISTINCT review_score) FROM stg_order_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1,2,3,4,5))
UNION ALL
SELECT 'stg_order_reviews', 'order_id', 'relationships', (SELECT count(*) FROM stg_order_reviews ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id))
UNION ALL
SELECT 'stg_product_category_translation' AS model_name, 'product_category_name' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_product_category_translation WHERE product_category_name IS NULL) AS failures
UNION ALL
SELECT 'stg_product_category_translation' AS model_name, 'product_category_name_english' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_product_category_translation WHERE product_category_name_english IS NULL) AS failures
UNION ALL
SELECT 'stg_product_category_translation', 'product_category_name', 'unique', (SELECT count(*) FROM (SELECT product_category_name FROM stg_product_category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1))
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_zip_code_prefix' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_geolocation WHERE geolocation_zip_code_prefix IS NULL) AS failures
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_latitude' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_geolocation WHERE geolocation_latitude IS NULL) AS failures
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_longitude' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_geolocation WHERE geolocation_longitude IS NULL) AS failures
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_city' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_geolocation WHERE geolocation_city IS NULL) AS failures
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_state' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM stg_geolocation WHERE geolocation_state IS NULL) AS failures
UNION ALL
SELECT 'int_products_enriched' AS model_name, 'product_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_products_enriched WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'int_products_enriched' AS model_name, 'product_category_name_english' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_products_enriched WHERE product_category_name_english IS NULL) AS failures
UNION ALL
SELECT 'int_products_enriched', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM int_products_enriched WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'order_item_key' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE order_item_key IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'product_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'seller_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'total_item_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_enriched WHERE total_item_value IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_enriched', 'order_item_key', 'unique', (SELECT count(*) FROM (SELECT order_item_key FROM int_order_items_enriched WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1))
UNION ALL
SELECT 'int_order_payments_aggregated' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_payments_aggregated WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_payments_aggregated' AS model_name, 'total_payment_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_payments_aggregated WHERE total_payment_value IS NULL) AS failures
UNION ALL
SELECT 'int_order_payments_aggregated', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM int_order_payments_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_order_items_aggregated' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_aggregated WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_aggregated' AS model_name, 'total_order_item_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_items_aggregated WHERE total_order_item_value IS NULL) AS failures
UNION ALL
SELECT 'int_order_items_aggregated', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM int_order_items_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_order_reviews_aggregated' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_reviews_aggregated WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'int_order_reviews_aggregated' AS model_name, 'average_review_score' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_order_reviews_aggregated WHERE average_review_score IS NULL) AS failures
UNION ALL
SELECT 'int_order_reviews_aggregated', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM int_order_reviews_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'order_status' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE order_status IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'item_count' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE item_count IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'total_order_item_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE total_order_item_value IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'total_payment_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM int_orders_enriched WHERE total_payment_value IS NULL) AS failures
UNION ALL
SELECT 'int_orders_enriched', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM int_orders_enriched WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_unique_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_customers WHERE customer_unique_id IS NULL) AS failures
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_state' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_customers WHERE customer_state IS NULL) AS failures
UNION ALL
SELECT 'dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_products' AS model_name, 'product_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'dim_products' AS model_name, 'product_category_name_english' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_products WHERE product_category_name_english IS NULL) AS failures
UNION ALL
SELECT 'dim_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_sellers' AS model_name, 'seller_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_sellers WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'dim_sellers' AS model_name, 'seller_state' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM dim_sellers WHERE seller_state IS NULL) AS failures
UNION ALL
SELECT 'dim_sellers', 'seller_id', 'unique', (SELECT count(*) FROM (SELECT seller_id FROM dim_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1))
UNION ALL
SELECT 'fct_orders' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'fct_orders' AS model_name, 'customer_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'fct_orders' AS model_name, 'order_status' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_orders WHERE order_status IS NULL) AS failures
UNION ALL
SELECT 'fct_orders' AS model_name, 'total_order_item_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_orders WHERE total_order_item_value IS NULL) AS failures
UNION ALL
SELECT 'fct_orders' AS model_name, 'total_payment_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_orders WHERE total_payment_value IS NULL) AS failures
UNION ALL
SELECT 'fct_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'fct_orders', 'customer_id', 'relationships', (SELECT count(*) FROM fct_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = ch.customer_id))
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_item_key' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_order_items WHERE order_item_key IS NULL) AS failures
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_order_items WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'fct_order_items' AS model_name, 'total_item_value' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM fct_order_items WHERE total_item_value IS NULL) AS failures
UNION ALL
SELECT 'fct_order_items', 'order_item_key', 'unique', (SELECT count(*) FROM (SELECT order_item_key FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1))
UNION ALL
SELECT 'fct_order_items', 'order_id', 'relationships', (SELECT count(*) FROM fct_order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fct_orders p WHERE p.order_id = ch.order_id))
UNION ALL
SELECT 'fct_order_items', 'customer_id', 'relationships', (SELECT count(*) FROM fct_order_items ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = ch.customer_id))
UNION ALL
SELECT 'fct_order_items', 'product_id', 'relationships', (SELECT count(*) FROM fct_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = ch.product_id))
UNION ALL
SELECT 'fct_order_items', 'seller_id', 'relationships', (SELECT count(*) FROM fct_order_items ch WHERE ch.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sellers p WHERE p.seller_id = ch.seller_id))
UNION ALL
SELECT 'mart_daily_sales' AS model_name, 'order_purchase_date' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_daily_sales WHERE order_purchase_date IS NULL) AS failures
UNION ALL
SELECT 'mart_daily_sales' AS model_name, 'total_revenue' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_daily_sales WHERE total_revenue IS NULL) AS failures
UNION ALL
SELECT 'mart_daily_sales', 'order_purchase_date', 'unique', (SELECT count(*) FROM (SELECT order_purchase_date FROM mart_daily_sales WHERE order_purchase_date IS NOT NULL GROUP BY order_purchase_date HAVING count(*) > 1))
UNION ALL
SELECT 'mart_product_category_performance' AS model_name, 'product_category_name_english' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_product_category_performance WHERE product_category_name_english IS NULL) AS failures
UNION ALL
SELECT 'mart_product_category_performance' AS model_name, 'total_product_revenue' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_product_category_performance WHERE total_product_revenue IS NULL) AS failures
UNION ALL
SELECT 'mart_product_category_performance', 'product_category_name_english', 'unique', (SELECT count(*) FROM (SELECT product_category_name_english FROM mart_product_category_performance WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english HAVING count(*) > 1))
UNION ALL
SELECT 'mart_customer_summary' AS model_name, 'customer_unique_id' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_customer_summary WHERE customer_unique_id IS NULL) AS failures
UNION ALL
SELECT 'mart_customer_summary' AS model_name, 'lifetime_revenue' AS column_name, 'not_null' AS rule, (SELECT count(*) FROM mart_customer_summary WHERE lifetime_revenue IS NULL) AS failures
UNION ALL
SELECT 'mart_customer_summary', 'customer_unique_id', 'unique', (SELECT count(*) FROM (SELECT customer_unique_id FROM mart_customer_summary WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1))
UNION ALL
SELECT 'fct_orders', CAST(NULL AS VARCHAR), 'reconciliation', (SELECT count(*) FROM reconcile_payment_totals)
