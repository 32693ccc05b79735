WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM order_items GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received FROM order_payments GROUP BY ALL
)
SELECT
    order_id, order_status, coalesce(due, 0)::DECIMAL(22, 2) AS billed,
    coalesce(received, 0)::DECIMAL(22, 2) AS paid, (paid - billed)::DECIMAL(22, 2) AS difference,
    CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payments'
         WHEN received > due THEN 'overpaid' WHEN received < due THEN 'underpaid' END AS finding
FROM shop_orders LEFT JOIN bills USING (order_id) LEFT JOIN receipts USING (order_id)
WHERE finding IS NOT NULL
