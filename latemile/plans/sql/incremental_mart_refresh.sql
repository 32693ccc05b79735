SELECT
    merged.* EXCLUDE (last_update_id, merge_action),
    if(order_status = 'delivered',
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false), NULL) AS is_late,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INTEGER
    AS delivery_delay_days,
    review.* EXCLUDE (order_id),
    last_update_id IS NOT NULL AS refreshed
FROM merge_order_updates AS merged LEFT JOIN first_review_per_order AS review USING (order_id)
