-- The columns of the source tables. `size` is a text's greatest length or a decimal's scale.
SELECT
    table_name,
    unnest(range(1, len(fields) + 1))::INTEGER AS column_position,
    unnest(fields)[1] AS column_name,
    unnest(fields)[2] AS kind,
    unnest(fields)[3] AS size,
    unnest(range(len(fields))) < key_columns AS in_key,
    unnest(range(len(fields))) < required_columns AS required
FROM (VALUES
    ('customers', 1, 2, [
        ('customer_id', 'text', 32), ('customer_unique_id', 'text', 32),
        ('customer_zip_code_prefix', 'text', 5), ('customer_city', 'text', 100), ('customer_state', 'text', 2)]),
    ('sellers', 1, 1, [
        ('seller_id', 'text', 32), ('seller_zip_code_prefix', 'text', 5), ('seller_city', 'text', 100),
        ('seller_state', 'text', 2)]),
    ('category_translation', 1, 1, [
        ('product_category_name', 'text', 100), ('product_category_name_english', 'text', 100)]),
    ('products', 1, 1, [
        ('product_id', 'text', 32), ('product_category_name', 'text', 100), ('product_name_length', 'int', NULL),
        ('product_description_length', 'int', NULL), ('product_photos_qty', 'int', NULL),
        ('product_weight_g', 'int', NULL), ('product_length_cm', 'int', NULL),
        ('product_height_cm', 'int', NULL), ('product_width_cm', 'int', NULL)]),
    ('shop_orders', 1, 2, [
        ('order_id', 'text', 32), ('customer_id', 'text', 32), ('order_status', 'text', 20),
        ('order_purchase_timestamp', 'time', NULL), ('order_approved_at', 'time', NULL),
        ('order_delivered_carrier_date', 'time', NULL), ('order_delivered_customer_date', 'time', NULL),
        ('order_estimated_delivery_date', 'time', NULL)]),
    ('order_items', 2, 2, [
        ('order_id', 'text', 32), ('order_item_id', 'int', NULL), ('product_id', 'text', 32),
        ('seller_id', 'text', 32), ('shipping_limit_date', 'time', NULL), ('price', 'decimal', 2),
        ('freight_value', 'decimal', 2)]),
    ('order_payments', 2, 2, [
        ('order_id', 'text', 32), ('payment_sequential', 'int', NULL), ('payment_type', 'text', 20),
        ('payment_installments', 'int', NULL), ('payment_value', 'decimal', 2)]),
    ('order_reviews', 1, 2, [
        ('review_id', 'text', 32), ('order_id', 'text', 32), ('review_score', 'int', NULL),
        ('review_comment_title', 'text', 255), ('review_comment_message', 'text', NULL),
        ('review_creation_date', 'time', NULL), ('review_answer_timestamp', 'time', NULL)]),
    ('geolocation', 0, 0, [
        ('geolocation_zip_code_prefix', 'text', 5), ('geolocation_lat', 'decimal', 6),
        ('geolocation_lng', 'decimal', 6), ('geolocation_city', 'text', 100), ('geolocation_state', 'text', 2)])
) AS declared (table_name, key_columns, required_columns, fields)
