SELECT
    product_id,
    product_category_name,
    product_category_name_english,
    product_weight_g,
    round_even(product_length_cm * product_height_cm * product_width_cm * 100, 0) / 100
        AS product_volume_cm3
FROM clean_products
