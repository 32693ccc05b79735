WITH sizes AS (
    SELECT unnest(['test', 'train']) AS split, is_late,
        unnest([round(count(*) / 5), count(*) - round(count(*) / 5)])::BIGINT AS order_count
    FROM order_features
    WHERE estimated_delivery_days IS NOT NULL
    GROUP BY is_late
)
SELECT *,
    order_count / sum(order_count) OVER same_split AS class_share,
    if(split = 'train', sum(order_count) OVER same_split / (order_count * count(*) OVER same_split), NULL)
    AS class_weight
FROM sizes
WHERE order_count > 0
WINDOW same_split AS (PARTITION BY split)
