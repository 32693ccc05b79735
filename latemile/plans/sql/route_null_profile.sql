SELECT column_name, row_count, row_count - known AS null_count
FROM (
    UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(
            * EXCLUDE (order_item_id, customer_valid, seller_valid, raw_distance_km, distance_km)))
        FROM item_routes
    ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE known
)
