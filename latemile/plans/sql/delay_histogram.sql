WITH delays AS (
    SELECT delivery_delay_days AS delay, greatest(ceil((max(delay) OVER () - min(delay) OVER ()) / 49), 1) AS width
    FROM order_lateness
    WHERE delay IS NOT NULL
)
SELECT
    (floor(delay / width) * width)::INTEGER AS bin_start,
    (floor(delay / width) * width + width)::INTEGER AS bin_end,
    count(*) AS order_count
FROM delays
GROUP BY ALL
