-- uses models
SELECT customer_state,
       nullif(trim(regexp_replace(lower(strip_accents(nfc_normalize(customer_city))), '\s+', ' ', 'g')), '') AS customer_city,
       count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count, sum(total_payment_value) AS total_revenue
FROM int_orders_enriched WHERE order_status = 'delivered' GROUP BY 1, 2
