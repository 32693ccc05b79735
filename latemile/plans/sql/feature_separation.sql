-- The rank-sum form of the area under the ROC curve.
WITH ranked AS (
    SELECT place, is_late,
        rank() OVER (PARTITION BY place ORDER BY round(value, 3))
        + (count(*) OVER (PARTITION BY place, round(value, 3)) - 1) / 2 AS middle_rank
    FROM feature_values
    WHERE value IS NOT NULL
)
SELECT
    feature, count(*) FILTER (is_late = 1) AS late_orders, count(*) FILTER (is_late = 0) AS on_time_orders,
    (sum(middle_rank * is_late) - late_orders * (late_orders + 1) / 2) / nullif(late_orders * on_time_orders, 0)
    AS roc_area
FROM feature_names LEFT JOIN ranked USING (place)
WHERE feature <> 'is_late'
GROUP BY feature
