-- uses models
-- Each person's orders in sequence with running delivered revenue.
SELECT order_id, customer_unique_id,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(date_diff('day', lag(order_purchase_date) OVER w, order_purchase_date) AS INTEGER) AS days_since_previous_order,
       CAST(sum(CASE WHEN order_status = 'delivered' THEN total_payment_value ELSE 0 END)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) AS cumulative_delivered_revenue
FROM fct_orders
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
