-- uses models
-- The ten persons with the highest lifetime delivered revenue.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC NULLS LAST, customer_unique_id) AS INTEGER) AS rank,
           customer_unique_id, lifetime_revenue, total_order_count, delivered_order_count
    FROM mart_customer_summary WHERE customer_unique_id IS NOT NULL)
WHERE rank <= 10
