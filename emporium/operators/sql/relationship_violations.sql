-- uses models
-- Dangling non-null child values of the declared relationships.
SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, CAST(ch.customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = ch.customer_id) GROUP BY ch.customer_id
UNION ALL
SELECT 'stg_order_items' AS model_name, 'order_id' AS column_name, CAST(ch.order_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id) GROUP BY ch.order_id
UNION ALL
SELECT 'stg_order_items' AS model_name, 'product_id' AS column_name, CAST(ch.product_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = ch.product_id) GROUP BY ch.product_id
UNION ALL
SELECT 'stg_order_items' AS model_name, 'seller_id' AS column_name, CAST(ch.seller_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_items ch WHERE ch.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_sellers p WHERE p.seller_id = ch.seller_id) GROUP BY ch.seller_id
UNION ALL
SELECT 'stg_order_payments' AS model_name, 'order_id' AS column_name, CAST(ch.order_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_payments ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id) GROUP BY ch.order_id
UNION ALL
SELECT 'stg_order_reviews' AS model_name, 'order_id' AS column_name, CAST(ch.order_id AS VARCHAR) AS value, count(*) AS occurrences FROM stg_order_reviews ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = ch.order_id) GROUP BY ch.order_id
UNION ALL
SELECT 'fct_orders' AS model_name, 'customer_id' AS column_name, CAST(ch.customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = ch.customer_id) GROUP BY ch.customer_id
UNION ALL
SELECT 'fct_order_items' AS model_name, 'order_id' AS column_name, CAST(ch.order_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fct_orders p WHERE p.order_id = ch.order_id) GROUP BY ch.order_id
UNION ALL
SELECT 'fct_order_items' AS model_name, 'customer_id' AS column_name, CAST(ch.customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = ch.customer_id) GROUP BY ch.customer_id
UNION ALL
SELECT 'fct_order_items' AS model_name, 'product_id' AS column_name, CAST(ch.product_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = ch.product_id) GROUP BY ch.product_id
UNION ALL
SELECT 'fct_order_items' AS model_name, 'seller_id' AS column_name, CAST(ch.seller_id AS VARCHAR) AS value, count(*) AS occurrences FROM fct_order_items ch WHERE ch.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sellers p WHERE p.seller_id = ch.seller_id) GROUP BY ch.seller_id
