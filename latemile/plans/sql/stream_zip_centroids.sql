SELECT * FROM checked_zip_centroids
