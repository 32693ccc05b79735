WITH RECURSIVE links AS (
    SELECT DISTINCT one.order_id, other.order_id AS neighbour
    FROM order_reviews AS one JOIN order_reviews AS other USING (review_id)
    WHERE one.order_id <> other.order_id
), reachable AS (
    SELECT order_id, neighbour AS reached FROM links
    UNION
    SELECT reachable.order_id, neighbour FROM reachable JOIN links ON links.order_id = reached
)
SELECT
    order_id, min(reached) AS group_id, count(*) AS group_size,
    order_id IN (SELECT order_id FROM dedupe_review_ids) AS keeps_review
FROM reachable
GROUP BY order_id
