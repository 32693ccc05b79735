WITH order_categories AS (
    SELECT
        order_id, is_late, review_score, coalesce(product_category_name_english, '(unknown)') AS category,
        count(*) AS items, sum(price) AS worth
    FROM order_items
    JOIN orders_transformed USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
    WHERE is_late IS NOT NULL
    GROUP BY ALL
)
SELECT
    category, sum(items)::BIGINT AS item_count, count(*) AS order_count, count(*) FILTER (is_late) AS late_orders,
    100 * late_orders / order_count AS late_pct,
    coalesce(sum(worth) FILTER (is_late), 0)::DECIMAL(20, 2) AS late_value,
    avg(review_score) FILTER (NOT is_late) - avg(review_score) FILTER (is_late) AS score_gap
FROM order_categories
GROUP BY category
