WITH measured AS (
    SELECT
        a.place AS place_a, b.place AS place_b, count(*) AS pair_count,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
    FROM feature_values AS a JOIN feature_values AS b USING (order_id)
    WHERE a.place < b.place AND a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM feature_names AS a
JOIN feature_names AS b ON a.place < b.place
LEFT JOIN measured ON place_a = a.place AND place_b = b.place
