-- uses models
-- Distinct cleaned geolocation readings with their copy counts.
SELECT geolocation_zip_code_prefix, geolocation_latitude, geolocation_longitude,
       geolocation_city, geolocation_state, count(*) AS copies
FROM stg_geolocation
GROUP BY ALL
