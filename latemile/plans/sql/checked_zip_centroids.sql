SELECT *, coalesce(lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -32, false) AS centre_valid
FROM zip_centroids
