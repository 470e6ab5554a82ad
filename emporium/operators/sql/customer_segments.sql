-- uses models
-- One-time versus repeat buyers.
SELECT segment, customer_count,
       CAST(customer_count AS DOUBLE) / sum(customer_count) OVER () AS customer_share,
       lifetime_revenue
FROM (
    SELECT CASE WHEN total_order_count > 1 THEN 'repeat' ELSE 'one_time' END AS segment,
           count(*) AS customer_count,
           CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) AS lifetime_revenue
    FROM mart_customer_summary WHERE customer_unique_id IS NOT NULL
    GROUP BY 1)
