-- uses models
-- Orders per purchase month with one count per accepted status.
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) FILTER (WHERE order_status = 'approved') AS approved,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled,
       count(*) FILTER (WHERE order_status = 'created') AS created,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
       count(*) FILTER (WHERE order_status = 'invoiced') AS invoiced,
       count(*) FILTER (WHERE order_status = 'processing') AS processing,
       count(*) FILTER (WHERE order_status = 'shipped') AS shipped,
       count(*) FILTER (WHERE order_status = 'unavailable') AS unavailable,
       count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
           ('approved','canceled','created','delivered','invoiced','processing','shipped','unavailable')) AS other,
       count(*) AS total
FROM stg_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
