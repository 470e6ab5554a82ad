-- uses models
-- Daily delivered revenue and orders with trailing seven-day totals.
SELECT d.order_purchase_date, d.total_revenue, d.order_count,
       CAST(sum(w.total_revenue) AS DECIMAL(38,2)) AS revenue_7d,
       CAST(sum(w.order_count) AS BIGINT) AS order_count_7d
FROM mart_daily_sales d
JOIN mart_daily_sales w
  ON w.order_purchase_date BETWEEN d.order_purchase_date - INTERVAL 6 DAY AND d.order_purchase_date
WHERE d.order_purchase_date IS NOT NULL
GROUP BY d.order_purchase_date, d.total_revenue, d.order_count
