-- uses models
-- Rows written per mart.
SELECT 'dim_customers' AS model_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
UNION ALL SELECT 'fct_order_items', count(*) FROM fct_order_items
UNION ALL SELECT 'mart_daily_sales', count(*) FROM mart_daily_sales
UNION ALL SELECT 'mart_customer_summary', count(*) FROM mart_customer_summary
UNION ALL SELECT 'mart_product_category_performance', count(*) FROM mart_product_category_performance
