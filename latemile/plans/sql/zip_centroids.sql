SELECT
    geolocation_zip_code_prefix AS zip_prefix, count(*) AS point_count,
    avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation
WHERE zip_prefix IS NOT NULL
GROUP BY ALL
