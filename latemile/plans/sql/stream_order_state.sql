SELECT latest.* EXCLUDE (received_at), is_late, delivery_delay_days
FROM latest_order_updates AS latest JOIN incremental_mart_refresh USING (order_id)
