-- Each clean product once, before the translation can repeat it.
SELECT
    product_id,
    product_category_name,
    round_even(number_product_weight_g * 100, 0) / 100 AS product_weight_g,
    round_even(number_product_length_cm * 100, 0) / 100 AS product_length_cm,
    round_even(number_product_height_cm * 100, 0) / 100 AS product_height_cm,
    round_even(number_product_width_cm * 100, 0) / 100 AS product_width_cm,
    if(number_product_photos_qty % 1 = 0, number_product_photos_qty, NULL)::BIGINT
        AS product_photos_qty
FROM parsed_products
WHERE product_id <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_row) = 1
