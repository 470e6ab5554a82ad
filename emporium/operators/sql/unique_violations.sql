-- uses models
-- Repeated non-null values of declared unique columns.
SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_item_key' AS column_name, CAST(order_item_key AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_sellers' AS model_name, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_payment_key' AS column_name, CAST(order_payment_key AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_payments WHERE order_payment_key IS NOT NULL GROUP BY order_payment_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_review_key' AS column_name, CAST(order_review_key AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_reviews WHERE order_review_key IS NOT NULL GROUP BY order_review_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_product_category_translation' AS model_name, 'product_category_name' AS column_name, CAST(product_category_name AS VARCHAR) AS value, count(*) AS occurrences FROM stg_product_category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
UNION ALL
SELECT 'int_products_enriched' AS model_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_products_enriched WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'int_order_items_enriched' AS model_name, 'order_item_key' AS column_name, CAST(order_item_key AS VARCHAR) AS value, count(*) AS occurrences FROM int_order_items_enriched WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1
UNION ALL
SELECT 'int_order_payments_aggregated' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_order_payments_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'int_order_items_aggregated' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_order_items_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'int_order_reviews_aggregated' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_order_reviews_aggregated WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'int_orders_enriched' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM int_orders_enriched WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers' AS model_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS model_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_sellers' AS model_name, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders' AS model_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_item_key' AS column_name, CAST(order_item_key AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) > 1
UNION ALL
SELECT 'mart_daily_sales' AS model_name, 'order_purchase_date' AS column_name, CAST(order_purchase_date AS VARCHAR) AS value, count(*) AS occurrences FROM mart_daily_sales WHERE order_purchase_date IS NOT NULL GROUP BY order_purchase_date HAVING count(*) > 1
UNION ALL
SELECT 'mart_product_category_performance' AS model_name, 'product_category_name_english' AS column_name, CAST(product_category_name_english AS VARCHAR) AS value, count(*) AS occurrences FROM mart_product_category_performance WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english HAVING count(*) > 1
UNION ALL
SELECT 'mart_customer_summary' AS model_name, 'customer_unique_id' AS column_name, CAST(customer_unique_id AS VARCHAR) AS value, count(*) AS occurrences FROM mart_customer_summary WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1
