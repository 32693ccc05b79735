SELECT
    zip_prefix, point_count, count(geolocation_lat) AS valid_points,
    avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
    centre_valid AS plain_centre_valid, NOT centre_valid AND valid_points > 0 AS recovered
FROM checked_zip_centroids LEFT JOIN plausible_points ON geolocation_zip_code_prefix = zip_prefix
GROUP BY zip_prefix, point_count, centre_valid
