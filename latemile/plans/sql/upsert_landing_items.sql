WITH incoming AS (
    SELECT
        fields[1] AS order_id, try_cast(fields[2] AS INTEGER) AS order_item_id, fields[3] AS product_id,
        fields[4] AS seller_id, try_cast(trim(fields[5]) AS TIMESTAMP) AS shipping_limit_date,
        try_cast(fields[6] AS DECIMAL(10, 2)) AS price, try_cast(fields[7] AS DECIMAL(10, 2)) AS freight_value
    FROM landing_faults JOIN landing_quarantine USING (record_id, table_name)
    WHERE table_name = 'order_items' AND verdict = 'accepted'
), changed AS (
    FROM incoming EXCEPT FROM order_items
)
SELECT changed.*, if(order_items.order_id IS NULL, 'inserted', 'updated') AS merge_action
FROM changed LEFT JOIN order_items USING (order_id, order_item_id)
UNION ALL
SELECT *, 'unchanged' FROM order_items ANTI JOIN changed USING (order_id, order_item_id)
