-- uses models
-- Mean coordinate, reading count and most frequent state per zip prefix.
, readings AS (
    SELECT * FROM stg_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_latitude IS NOT NULL
      AND geolocation_longitude IS NOT NULL),
states AS (
    SELECT geolocation_zip_code_prefix, geolocation_state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_state) AS rn
    FROM readings WHERE geolocation_state IS NOT NULL
    GROUP BY 1, 2)
SELECT r.geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_latitude) AS latitude,
       avg(geolocation_longitude) AS longitude, count(*) AS reading_count,
       any_value(s.geolocation_state) AS state
FROM readings r LEFT JOIN states s ON r.geolocation_zip_code_prefix = s.geolocation_zip_code_prefix AND s.rn = 1
GROUP BY 1
