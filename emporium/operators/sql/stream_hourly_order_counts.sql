-- Orders and delivered orders per purchase hour.
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, count(*) AS order_count,
       count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'delivered') AS delivered_count
FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
