SELECT
    stage, count(km) AS value_count, avg(km) AS mean_km, stddev_samp(km) AS stddev_km, min(km) AS min_km,
    quantile_cont(km, 0.25) AS p25_km, quantile_cont(km, 0.5) AS p50_km, quantile_cont(km, 0.75) AS p75_km,
    max(km) AS max_km
FROM (VALUES ('raw'), ('masked')) AS stages (stage)
LEFT JOIN (
    SELECT unnest(['raw', 'masked']) AS stage, unnest([raw_distance_km, distance_km]) AS km FROM item_routes
) USING (stage)
GROUP BY stage
