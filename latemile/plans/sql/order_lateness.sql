SELECT *,
    if(order_status = 'delivered',
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false), NULL) AS is_late,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INTEGER
    AS delivery_delay_days
FROM shop_orders
