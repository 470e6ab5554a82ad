-- uses models
-- New persons per month of their first order.
SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS month, count(*) AS new_customers
FROM mart_customer_summary WHERE customer_unique_id IS NOT NULL
GROUP BY 1
