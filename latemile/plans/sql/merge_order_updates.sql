WITH changed AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM latest_order_updates EXCEPT FROM shop_orders
)
SELECT * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id, CASE
    WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'inserted'
    WHEN order_id IN (SELECT order_id FROM changed) THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM latest_order_updates
UNION ALL
SELECT *, NULL, 'unchanged' FROM shop_orders ANTI JOIN order_updates USING (order_id)
