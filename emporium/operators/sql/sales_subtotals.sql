-- uses models
-- Delivered sales over every subset of month, state and category.
, sold AS (
    SELECT CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
           p.product_category_name_english, f.order_id, f.customer_unique_id, f.price
    FROM fct_order_items f
    LEFT JOIN dim_products p ON f.product_id = p.product_id
    LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
    WHERE f.order_status = 'delivered')
SELECT month, customer_state, product_category_name_english,
       grouping(month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(product_category_name_english) = 1 AS all_categories,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS customer_count, CAST(sum(price) AS DECIMAL(22, 2)) AS total_product_revenue
FROM sold GROUP BY CUBE (month, customer_state, product_category_name_english)
HAVING count(*) > 0
