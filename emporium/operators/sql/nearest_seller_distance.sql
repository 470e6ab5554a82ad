-- uses models
-- Distance from each customer zip prefix to the nearest seller of each category bought there.
, centroids AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_latitude) AS lat, avg(geolocation_longitude) AS lng
    FROM stg_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_latitude IS NOT NULL
      AND geolocation_longitude IS NOT NULL GROUP BY 1),
sold AS (
    SELECT p.product_category_name AS category, c.customer_zip_code_prefix AS zip, cc.lat, cc.lng, sc.lat AS slat, sc.lng AS slng
    FROM stg_order_items i
    JOIN stg_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
    JOIN stg_products p ON i.product_id = p.product_id AND p.product_category_name IS NOT NULL
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip
    LEFT JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip),
own AS (
    SELECT category, zip, lat, lng, count(*) AS item_count,
           avg(CASE WHEN slat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - slat) / 2), 2)
               + cos(radians(slat)) * cos(radians(lat)) * pow(sin(radians(lng - slng) / 2), 2)))) END) AS average_km
    FROM sold WHERE lat IS NOT NULL GROUP BY ALL),
offered AS (SELECT DISTINCT category, slat, slng FROM sold WHERE slat IS NOT NULL)
SELECT o.category AS product_category_name, o.zip AS customer_zip_code_prefix, o.item_count,
       min(CASE WHEN s.slat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(o.lat - s.slat) / 2), 2)
           + cos(radians(s.slat)) * cos(radians(o.lat)) * pow(sin(radians(o.lng - s.slng) / 2), 2)))) END) AS nearest_seller_km,
       o.average_km AS average_seller_km
FROM own o LEFT JOIN offered s ON s.category = o.category
GROUP BY o.category, o.zip, o.item_count, o.average_km
