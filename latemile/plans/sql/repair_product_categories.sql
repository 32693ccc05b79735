SELECT
    products.* REPLACE (known.product_category_name AS product_category_name),
    if(known.product_category_name IS NULL, products.product_category_name, NULL) AS cleared_category
FROM products
LEFT JOIN category_translation AS known ON known.product_category_name = products.product_category_name
