SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
