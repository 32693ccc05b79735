WITH strata AS (
    SELECT
        count(*) FILTER (is_late) AS late, sum(review_score) FILTER (is_late) AS late_stars,
        count(*) FILTER (NOT is_late) AS on_time, sum(review_score) FILTER (NOT is_late) AS on_time_stars
    FROM orders_transformed JOIN customers USING (customer_id)
    WHERE review_score IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY customer_state, date_trunc('month', order_purchase_timestamp)
    HAVING late > 0 AND on_time > 0
)
SELECT
    count(*) AS stratum_count,
    coalesce(sum(late), 0)::BIGINT AS late_orders,
    coalesce(sum(on_time), 0)::BIGINT AS on_time_orders,
    sum(on_time_stars) / sum(on_time) - sum(late_stars) / sum(late) AS raw_gap,
    weighted_avg(on_time_stars / on_time - late_stars / late, late) AS adjusted_gap
FROM strata
