-- uses models
-- Rows breaking a declared not-null rule, with the row's key value.
SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'stg_customers' AS model_name, 'customer_unique_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM stg_customers WHERE customer_unique_id IS NULL
UNION ALL
SELECT 'stg_customers' AS model_name, 'customer_state' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM stg_customers WHERE customer_state IS NULL
UNION ALL
SELECT 'stg_orders' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_orders WHERE order_id IS NULL
UNION ALL
SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM stg_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM stg_orders WHERE order_status IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_item_key' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_order_items WHERE order_item_key IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_item_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE order_item_id IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'product_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'seller_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE seller_id IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'price' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE price IS NULL
UNION ALL
SELECT 'stg_order_items' AS model_name, 'freight_value' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM stg_order_items WHERE freight_value IS NULL
UNION ALL
SELECT 'stg_products' AS model_name, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_products WHERE product_id IS NULL
UNION ALL
SELECT 'stg_sellers' AS model_name, 'seller_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_sellers WHERE seller_id IS NULL
UNION ALL
SELECT 'stg_sellers' AS model_name, 'seller_state' AS column_name, CAST(seller_id AS VARCHAR) AS row_key FROM stg_sellers WHERE seller_state IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_payment_key' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_order_payments WHERE order_payment_key IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_id' AS column_name, CAST(order_payment_key AS VARCHAR) AS row_key FROM stg_order_payments WHERE order_id IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_sequential' AS column_name, CAST(order_payment_key AS VARCHAR) AS row_key FROM stg_order_payments WHERE payment_sequential IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_type' AS column_name, CAST(order_payment_key AS VARCHAR) AS row_key FROM stg_order_payments WHERE payment_type IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_installments' AS column_name, CAST(order_payment_key AS VARCHAR) AS row_key FROM stg_order_payments WHERE payment_installments IS NULL
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'payment_value' AS column_name, CAST(order_payment_key AS VARCHAR) AS row_key FROM stg_order_payments WHERE payment_value IS NULL
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_review_key' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_order_reviews WHERE order_review_key IS NULL
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'review_id' AS column_name, CAST(order_review_key AS VARCHAR) AS row_key FROM stg_order_reviews WHERE review_id IS NULL
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_id' AS column_name, CAST(order_review_key AS VARCHAR) AS row_key FROM stg_order_reviews WHERE order_id IS NULL
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'review_score' AS column_name, CAST(order_review_key AS VARCHAR) AS row_key FROM stg_order_reviews WHERE review_score IS NULL
UNION ALL
SELECT 'stg_product_category_translation' AS model_name, 'product_category_name' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_product_category_translation WHERE product_category_name IS NULL
UNION ALL
SELECT 'stg_product_category_translation' AS model_name, 'product_category_name_english' AS column_name, CAST(product_category_name AS VARCHAR) AS row_key FROM stg_product_category_translation WHERE product_category_name_english IS NULL
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_zip_code_prefix' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_geolocation WHERE geolocation_zip_code_prefix IS NULL
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_latitude' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_geolocation WHERE geolocation_latitude IS NULL
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_longitude' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_geolocation WHERE geolocation_longitude IS NULL
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_city' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_geolocation WHERE geolocation_city IS NULL
UNION ALL
SELECT 'stg_geolocation' AS model_name, 'geolocation_state' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM stg_geolocation WHERE geolocation_state IS NULL
UNION ALL
SELECT 'int_products_enriched' AS model_name, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_products_enriched WHERE product_id IS NULL
UNION ALL
SELECT 'int_products_enriched' AS model_name, 'product_category_name_english' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM int_products_enriched WHERE product_category_name_english IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'order_item_key' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE order_item_key IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'order_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE order_id IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'customer_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE customer_id IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'product_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE product_id IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'seller_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE seller_id IS NULL
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'total_item_value' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM int_order_items_enriched WHERE total_item_value IS NULL
UNION ALL
SELECT 'int_order_payments_aggregated' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_order_payments_aggregated WHERE order_id IS NULL
UNION ALL
SELECT 'int_order_payments_aggregated' AS model_name, 'total_payment_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_order_payments_aggregated WHERE total_payment_value IS NULL
UNION ALL
SELECT 'int_order_items_aggregated' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_order_items_aggregated WHERE order_id IS NULL
UNION ALL
SELECT 'int_order_items_aggregated' AS model_name, 'total_order_item_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_order_items_aggregated WHERE total_order_item_value IS NULL
UNION ALL
SELECT 'int_order_reviews_aggregated' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_order_reviews_aggregated WHERE order_id IS NULL
UNION ALL
SELECT 'int_order_reviews_aggregated' AS model_name, 'average_review_score' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_order_reviews_aggregated WHERE average_review_score IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM int_orders_enriched WHERE order_id IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'customer_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_orders_enriched WHERE customer_id IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'order_status' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_orders_enriched WHERE order_status IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'item_count' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_orders_enriched WHERE item_count IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'total_order_item_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_orders_enriched WHERE total_order_item_value IS NULL
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'total_payment_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM int_orders_enriched WHERE total_payment_value IS NULL
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM dim_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_unique_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM dim_customers WHERE customer_unique_id IS NULL
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_state' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM dim_customers WHERE customer_state IS NULL
UNION ALL
SELECT 'dim_products' AS model_name, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM dim_products WHERE product_id IS NULL
UNION ALL
SELECT 'dim_products' AS model_name, 'product_category_name_english' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM dim_products WHERE product_category_name_english IS NULL
UNION ALL
SELECT 'dim_sellers' AS model_name, 'seller_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM dim_sellers WHERE seller_id IS NULL
UNION ALL
SELECT 'dim_sellers' AS model_name, 'seller_state' AS column_name, CAST(seller_id AS VARCHAR) AS row_key FROM dim_sellers WHERE seller_state IS NULL
UNION ALL
SELECT 'fct_orders' AS model_name, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM fct_orders WHERE order_id IS NULL
UNION ALL
SELECT 'fct_orders' AS model_name, 'customer_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM fct_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'fct_orders' AS model_name, 'order_status' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM fct_orders WHERE order_status IS NULL
UNION ALL
SELECT 'fct_orders' AS model_name, 'total_order_item_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM fct_orders WHERE total_order_item_value IS NULL
UNION ALL
SELECT 'fct_orders' AS model_name, 'total_payment_value' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM fct_orders WHERE total_payment_value IS NULL
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_item_key' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM fct_order_items WHERE order_item_key IS NULL
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_id' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM fct_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'fct_order_items' AS model_name, 'total_item_value' AS column_name, CAST(order_item_key AS VARCHAR) AS row_key FROM fct_order_items WHERE total_item_value IS NULL
UNION ALL
SELECT 'mart_daily_sales' AS model_name, 'order_purchase_date' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM mart_daily_sales WHERE order_purchase_date IS NULL
UNION ALL
SELECT 'mart_daily_sales' AS model_name, 'total_revenue' AS column_name, CAST(order_purchase_date AS VARCHAR) AS row_key FROM mart_daily_sales WHERE total_revenue IS NULL
UNION ALL
SELECT 'mart_product_category_performance' AS model_name, 'product_category_name_english' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM mart_product_category_performance WHERE product_category_name_english IS NULL
UNION ALL
SELECT 'mart_product_category_performance' AS model_name, 'total_product_revenue' AS column_name, CAST(product_category_name_english AS VARCHAR) AS row_key FROM mart_product_category_performance WHERE total_product_revenue IS NULL
UNION ALL
SELECT 'mart_customer_summary' AS model_name, 'customer_unique_id' AS column_name, CAST(NULL AS VARCHAR) AS row_key FROM mart_customer_summary WHERE customer_unique_id IS NULL
UNION ALL
SELECT 'mart_customer_summary' AS model_name, 'lifetime_revenue' AS column_name, CAST(customer_unique_id AS VARCHAR) AS row_key FROM mart_customer_summary WHERE lifetime_revenue IS NULL
