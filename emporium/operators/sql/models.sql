-- The 23 marketplace models as DuckDB common table expressions over the raw
-- tables, used to check the Spark models.  Spark's semantics are spelled out
-- where DuckDB differs: trim only spaces, null-propagating concatenation,
-- integer sums as BIGINT, decimal sums at Spark's precision, decimal means
-- rounded half away from zero to six places.
WITH
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           trim(customer_city, ' ') AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state
    FROM customers),
stg_geolocation AS (
    SELECT geolocation_zip_code_prefix,
           geolocation_lat AS geolocation_latitude,
           geolocation_lng AS geolocation_longitude,
           trim(geolocation_city, ' ') AS geolocation_city,
           upper(trim(geolocation_state, ' ')) AS geolocation_state
    FROM geolocation),
stg_orders AS (
    SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM market_orders),
stg_order_items AS (
    SELECT order_id || '-' || CAST(order_item_id AS VARCHAR) AS order_item_key,
           order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    FROM order_items),
stg_order_payments AS (
    SELECT order_id || '-' || CAST(payment_sequential AS VARCHAR) AS order_payment_key,
           order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
           payment_installments, payment_value
    FROM order_payments),
stg_order_reviews AS (
    SELECT review_id || '-' || order_id AS order_review_key, review_id, order_id, review_score,
           trim(review_comment_title, ' ') AS review_comment_title,
           trim(review_comment_message, ' ') AS review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM order_reviews),
stg_products AS (
    SELECT product_id, lower(trim(product_category_name, ' ')) AS product_category_name,
           product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM products),
stg_product_category_translation AS (
    SELECT lower(trim(product_category_name, ' ')) AS product_category_name,
           lower(trim(product_category_name_english, ' ')) AS product_category_name_english
    FROM category_translation),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, trim(seller_city, ' ') AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM sellers),
int_products_enriched AS (
    SELECT p.product_id, p.product_category_name,
           coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
           p.product_name_length, p.product_description_length, p.product_photos_qty,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM stg_products p
    LEFT JOIN stg_product_category_translation t ON p.product_category_name = t.product_category_name),
int_order_items_enriched AS (
    SELECT i.order_item_key, i.order_id, i.order_item_id, o.customer_id, c.customer_unique_id,
           c.customer_city, c.customer_state, i.product_id, p.product_category_name,
           p.product_category_name_english, i.seller_id, s.seller_city, s.seller_state, o.order_status,
           o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
           o.order_delivered_customer_date, o.order_estimated_delivery_date, i.shipping_limit_date,
           i.price, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(13,2)) AS total_item_value
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN int_products_enriched p ON i.product_id = p.product_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id),
int_order_items_aggregated AS (
    SELECT order_id, count(*) AS item_count,
           count(DISTINCT product_id) AS distinct_product_count,
           count(DISTINCT seller_id) AS distinct_seller_count,
           CAST(sum(price) AS DECIMAL(22,2)) AS total_product_value,
           CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight_value,
           CAST(sum(total_item_value) AS DECIMAL(23,2)) AS total_order_item_value
    FROM int_order_items_enriched GROUP BY order_id),
int_order_payments_aggregated AS (
    SELECT order_id, count(*) AS payment_record_count,
           count(DISTINCT payment_type) AS payment_type_count,
           max(payment_installments) AS max_payment_installments,
           CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment_value
    FROM stg_order_payments GROUP BY order_id),
int_order_reviews_aggregated AS (
    SELECT order_id, count(*) AS review_count,
           avg(review_score) AS average_review_score,
           min(review_score) AS minimum_review_score,
           max(review_score) AS maximum_review_score,
           max(review_creation_date) AS latest_review_date,
           max(review_answer_timestamp) AS latest_review_answer_timestamp
    FROM stg_order_reviews GROUP BY order_id),
int_orders_enriched AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
           o.order_status, o.order_purchase_timestamp,
           CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
           o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN true
                ELSE false END AS is_late_delivery,
           coalesce(ia.item_count, 0) AS item_count,
           coalesce(ia.distinct_product_count, 0) AS distinct_product_count,
           coalesce(ia.distinct_seller_count, 0) AS distinct_seller_count,
           coalesce(ia.total_product_value, 0) AS total_product_value,
           coalesce(ia.total_freight_value, 0) AS total_freight_value,
           coalesce(ia.total_order_item_value, 0) AS total_order_item_value,
           coalesce(pa.payment_record_count, 0) AS payment_record_count,
           coalesce(pa.payment_type_count, 0) AS payment_type_count,
           coalesce(pa.max_payment_installments, 0) AS max_payment_installments,
           coalesce(pa.total_payment_value, 0) AS total_payment_value,
           ra.review_count, ra.average_review_score, ra.minimum_review_score, ra.maximum_review_score,
           ra.latest_review_date, ra.latest_review_answer_timestamp
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN int_order_items_aggregated ia ON o.order_id = ia.order_id
    LEFT JOIN int_order_payments_aggregated pa ON o.order_id = pa.order_id
    LEFT JOIN int_order_reviews_aggregated ra ON o.order_id = ra.order_id),
dim_customers AS (SELECT * FROM stg_customers),
dim_products AS (SELECT * FROM int_products_enriched),
dim_sellers AS (SELECT * FROM stg_sellers),
fct_orders AS (
    SELECT * EXCLUDE (customer_city, customer_state) FROM int_orders_enriched),
fct_order_items AS (
    SELECT order_item_key, order_id, order_item_id, customer_id, customer_unique_id, product_id,
           seller_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date,
           order_estimated_delivery_date, shipping_limit_date, price, freight_value, total_item_value
    FROM int_order_items_enriched),
mart_daily_sales AS (
    SELECT order_purchase_date,
           count(*) AS order_count,
           count(DISTINCT customer_unique_id) AS customer_count,
           CAST(sum(item_count) AS BIGINT) AS item_count,
           CAST(sum(total_payment_value) AS DECIMAL(32,2)) AS total_revenue,
           CAST(sign(sum(total_payment_value)) *
                ((abs(CAST(sum(total_payment_value) * 100 AS HUGEINT)) * 20000 + count(total_payment_value))
                 // (2 * count(total_payment_value))) AS DECIMAL(30,0)) * 0.000001
             ::DECIMAL(26,6) AS average_order_value,
           CAST(sum(total_freight_value) AS DECIMAL(32,2)) AS total_freight_value,
           avg(delivery_days) AS average_delivery_days,
           avg(average_review_score) AS average_review_score,
           count(*) FILTER (WHERE is_late_delivery) AS late_delivery_count
    FROM fct_orders WHERE order_status = 'delivered'
    GROUP BY order_purchase_date),
mart_customer_summary AS (
    SELECT customer_unique_id,
           min(order_purchase_date) AS first_order_date,
           max(order_purchase_date) AS latest_order_date,
           count(*) AS total_order_count,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered_order_count,
           CAST(sum(CASE WHEN order_status = 'delivered' THEN total_payment_value ELSE 0 END)
                AS DECIMAL(32,2)) AS lifetime_revenue,
           CASE WHEN count(*) FILTER (WHERE order_status = 'delivered') = 0 THEN NULL ELSE
           CAST(sign(sum(total_payment_value) FILTER (WHERE order_status = 'delivered')) *
                ((abs(CAST(sum(total_payment_value) FILTER (WHERE order_status = 'delivered') * 100 AS HUGEINT))
                  * 20000 + count(*) FILTER (WHERE order_status = 'delivered'))
                 // (2 * count(*) FILTER (WHERE order_status = 'delivered'))) AS DECIMAL(30,0)) * 0.000001
           END::DECIMAL(26,6) AS average_delivered_order_value,
           avg(average_review_score) AS average_review_score,
           count(*) FILTER (WHERE is_late_delivery) AS late_delivery_count
    FROM fct_orders GROUP BY customer_unique_id),
mart_product_category_performance AS (
    SELECT p.product_category_name_english,
           count(*) AS item_count,
           count(DISTINCT f.order_id) AS order_count,
           count(DISTINCT f.product_id) AS product_count,
           count(DISTINCT f.seller_id) AS seller_count,
           CAST(sum(f.price) AS DECIMAL(22,2)) AS total_product_revenue,
           CAST(sum(f.freight_value) AS DECIMAL(22,2)) AS total_freight_value,
           CAST(sum(f.total_item_value) AS DECIMAL(23,2)) AS total_item_value,
           CASE WHEN count(f.price) = 0 THEN NULL ELSE
           CAST(sign(sum(f.price)) * ((abs(CAST(sum(f.price) * 100 AS HUGEINT)) * 20000 + count(f.price))
                // (2 * count(f.price))) AS DECIMAL(30,0)) * 0.000001
           END::DECIMAL(16,6) AS average_item_price
    FROM fct_order_items f
    LEFT JOIN dim_products p ON f.product_id = p.product_id
    WHERE f.order_status = 'delivered'
    GROUP BY p.product_category_name_english)
