SELECT feature AS column_name, count(order_id) AS row_count, count(order_id) - count(value) AS null_count
FROM feature_names LEFT JOIN feature_values USING (place)
WHERE feature <> 'is_late'
GROUP BY ALL
