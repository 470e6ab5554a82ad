-- uses models
-- Haversine distance between seller and customer zip centroids per delivered item.
, readings AS (
    SELECT * FROM stg_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_latitude IS NOT NULL
      AND geolocation_longitude IS NOT NULL),
centroids AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_latitude) AS lat, avg(geolocation_longitude) AS lng
    FROM readings GROUP BY 1)
SELECT i.order_id, i.order_item_id,
       CASE WHEN cc.lat IS NOT NULL AND sc.lat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(cc.lat - sc.lat) / 2), 2)
           + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2)))) END AS distance_km,
       i.freight_value, i.price
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip
LEFT JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip
WHERE o.order_status = 'delivered'
